-- The results whose four levels miss 100 by more than rounding explains.
SELECT full_code, indicator_subtype, grade_level, report_subgroup,
       below_basic + basic + proficient + advanced AS level_sum,
       100 * (proficient + advanced) / nullif(level_sum, 0) AS scaled_rate
FROM raw_assessments
WHERE isfinite(level_sum) AND abs(level_sum - 100) > 0.25
