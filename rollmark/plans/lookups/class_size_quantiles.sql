-- Exact percentiles of the head counts of each grade.
WITH grades AS (
    SELECT grade, count(*) AS n,
           list_transform(quantile_cont(enrollment, [0.1, 0.25, 0.5, 0.75, 0.9]), lambda x: round(x + 1e-9, 2)) AS q
    FROM $int_enrollment_long
    GROUP BY grade
)
SELECT grade, n, q[1] AS p10, q[2] AS p25, q[3] AS median, q[4] AS p75, q[5] AS p90 FROM grades
