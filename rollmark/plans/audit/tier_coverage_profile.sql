-- The extremes of reported grades, expected grades and their ratio in each tier.
WITH schools(suppression_flag, reported, expected, ratio) AS (
    SELECT suppression_flag, grades_with_data, grades_in_universe, round(ratio + 1e-9, 2)
    FROM $coverage_ratios
    WHERE basis = 'grades'
)
SELECT suppression_flag, min(reported) AS min_with, max(reported) AS max_with, min(expected) AS min_universe,
       max(expected) AS max_universe, min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM schools
GROUP BY ALL
ORDER BY ALL
