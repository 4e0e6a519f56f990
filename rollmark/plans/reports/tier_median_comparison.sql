-- Median and mean rates of Complete and of Partial schools.
WITH tiers AS (
    SELECT subject, suppression_flag, count(*) AS n, median(pct_proficient) AS middle, avg(pct_proficient) AS mean
    FROM $school_subject_proficiency
    GROUP BY ALL
)
SELECT subject, suppression_flag, n, round(middle + sign(middle) * 1e-9, 1) AS median_pp,
       round(mean + sign(mean) * 1e-9, 1) AS mean_pp
FROM tiers
WHERE suppression_flag IN ('Complete', 'Partial')
ORDER BY ALL
