-- Each grade's share of all students.
SELECT *, round(100 * students / sum(students) OVER () + 1e-9, 1) AS pct
FROM (SELECT grade, count(*) AS n_classes, sum(enrollment)::BIGINT AS students FROM $int_enrollment_long GROUP BY ALL)
