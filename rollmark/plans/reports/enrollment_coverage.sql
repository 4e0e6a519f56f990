-- The share of a subject's students whose school is in each tier.
WITH mart AS (
    SELECT *, enrollment_in_universe AS students, sum(enrollment_in_universe) OVER (PARTITION BY subject) AS in_subject
    FROM $school_subject_proficiency
)
SELECT suppression_flag, subject, count(*) AS n_schools, sum(students)::BIGINT AS total_enrollment,
       round(100 * sum(students) / max(in_subject) + 1e-9, 1) AS pct_of_state_enrollment
FROM mart
GROUP BY ALL
ORDER BY subject, suppression_flag
