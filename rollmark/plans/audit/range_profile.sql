-- The extremes of each percentage column, and its rows outside 0 to 100.
WITH lists(model, column_name, pcts) AS (
    SELECT 'school_subject_proficiency', 'pct_proficient', list(pct_proficient) FROM $school_subject_proficiency
    UNION ALL SELECT 'int_school_subject_grade', 'pct_proficient', list(pct_proficient) FROM $int_school_subject_grade
    UNION ALL SELECT 'stg_assessments', unnest(['pct_advanced', 'pct_proficient_only', 'indicator_value_raw']),
                     unnest([list(pct_advanced), list(pct_proficient_only), list(indicator_value_raw)])
              FROM $stg_assessments
)
SELECT model, column_name, list_min(pcts) AS min_pp, list_max(pcts) AS max_pp,
       coalesce(len(list_filter(pcts, lambda x: x NOT BETWEEN -1e-9 AND 100 + 1e-9)), 0) AS out_of_range
FROM lists
