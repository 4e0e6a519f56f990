-- Each grade's share of its county's students.
WITH grades AS (
    SELECT grade, left(school_code, 2) AS county_code, count(*) AS n_classes, sum(enrollment)::BIGINT AS students
    FROM $int_enrollment_long
    GROUP BY ALL
)
SELECT *, round(100 * students / sum(students) OVER (PARTITION BY county_code) + 1e-9, 1) AS pct FROM grades
