-- Rows that break "null exactly when", per rule and direction.
WITH staged AS $stg_assessments,
classified(check_name, is_null, should_be) AS (
    SELECT 'mart_rate', pct_proficient IS NULL, suppression_flag = 'No Data' FROM $school_subject_proficiency
    UNION ALL SELECT 'cell_rate', pct_proficient IS NULL, is_suppressed FROM $int_school_subject_grade
    UNION ALL SELECT 'score_pair', pct_advanced IS NULL, pct_proficient_only IS NULL FROM staged
    UNION ALL SELECT 'total_name', school_name IS NULL, agency_type <> 'School' FROM staged
)
SELECT check_name, count(is_null) AS n_rows, count(*) FILTER (should_be AND NOT is_null) AS unexpected_values,
       count(*) FILTER (is_null AND NOT should_be) AS unexpected_nulls
FROM (SELECT unnest(['mart_rate', 'cell_rate', 'score_pair', 'total_name']) AS check_name)
LEFT JOIN classified USING (check_name)
GROUP BY check_name
