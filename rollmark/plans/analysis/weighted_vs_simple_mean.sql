-- The weighted and the plain mean of each school's reported cells.
WITH means AS (
    SELECT school_code, subject, count(*) AS n_grades, weighted_avg(pct_proficient, enrollment) AS weighted_rate,
           avg(pct_proficient) AS simple_rate
    FROM $int_school_subject_grade
    WHERE NOT is_suppressed
    GROUP BY ALL
)
SELECT *, round(simple_rate - weighted_rate + sign(simple_rate - weighted_rate) * 1e-9, 2) + 0 AS difference_pp
FROM means
