-- The state rate, stated as the weighted mean of all reported cells.
SELECT subject, round(rate + sign(rate) * 1e-9, 2) AS state_pct_prof
FROM (SELECT subject, weighted_avg(pct_proficient, enrollment) AS rate FROM $int_school_subject_grade GROUP BY subject)
WHERE rate IS NOT NULL
ORDER BY subject
