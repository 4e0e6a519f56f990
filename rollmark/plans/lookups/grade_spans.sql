-- Schools by their first and last served grade.
SELECT grades[1] AS first_grade, grades[-1] AS last_grade, count(*) AS n_schools
FROM (SELECT list(grade ORDER BY grade) AS grades FROM $int_enrollment_long GROUP BY school_code)
GROUP BY ALL
