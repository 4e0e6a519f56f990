-- The state rate over all schools and over Complete ones, and their difference before rounding.
WITH means AS (
    SELECT subject, weighted_avg(pct_proficient, enrollment_with_data) AS everyone,
           weighted_avg(if(suppression_flag = 'Complete', pct_proficient, NULL), enrollment_with_data) AS complete
    FROM $school_subject_proficiency
    GROUP BY subject
)
SELECT subject, round(everyone + sign(everyone) * 1e-9, 2) AS state_avg_all_schools,
       round(complete + sign(complete) * 1e-9, 2) AS state_avg_complete_only,
       round(complete - everyone + sign(complete - everyone) * 1e-9, 2) + 0 AS delta_pp
FROM means
WHERE complete IS NOT NULL
ORDER BY subject
