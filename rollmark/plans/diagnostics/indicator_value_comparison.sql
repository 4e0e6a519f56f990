-- The indicator value against the rate, where all three scores are plausible.
WITH scores AS (
    SELECT subject_raw, grade, pct_advanced + pct_proficient_only AS rate, indicator_value_raw AS indicator
    FROM $stg_assessments
    WHERE COLUMNS(['pct_advanced', 'pct_proficient_only', 'indicator_value_raw']) BETWEEN 0 AND 100
)
SELECT subject_raw, grade, count(*) AS n, count(*) FILTER (abs(rate - indicator) < 1e-6) AS n_equal,
       avg(rate) AS mean_rate, avg(indicator) AS mean_indicator,
       CASE WHEN max(rate) - min(rate) >= 1e-6 AND max(indicator) - min(indicator) >= 1e-6
            THEN round(corr(rate, indicator) + sign(corr(rate, indicator)) * 1e-9, 4) + 0 END AS correlation
FROM scores
GROUP BY subject_raw, grade
