-- Extremes, exact percentiles and mean of the school rates of each subject.
WITH summary AS (
    SELECT subject, count(*) AS n_schools,
           list_transform(
               list_append(quantile_cont(pct_proficient, [0, 0.1, 0.25, 0.5, 0.75, 0.9, 1]), avg(pct_proficient)),
               lambda x: round(x + sign(x) * 1e-9, 1)) AS s
    FROM $school_subject_proficiency
    WHERE grades_with_data > 0
    GROUP BY subject
)
SELECT subject, n_schools, s[1] AS min_pp, s[2] AS p10, s[3] AS p25, s[4] AS median, s[5] AS p75, s[6] AS p90,
       s[7] AS max_pp, s[8] AS mean_pp
FROM summary
ORDER BY subject
