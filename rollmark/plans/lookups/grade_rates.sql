-- The weighted rate of each year, subject and grade.
SELECT year, subject, grade, weighted_avg(pct_proficient, enrollment) AS pct_proficient
FROM (SELECT 'prior' AS year, * FROM $prior_cells UNION ALL SELECT 'current', * FROM $int_school_subject_grade)
GROUP BY year, subject, grade
