-- Every number of the eight reports, by report, row and column.
WITH reports AS (
    SELECT 'tier_distribution' AS report, suppression_flag || '|' || subject AS row_key,
           * EXCLUDE (suppression_flag, subject)
    FROM $tier_distribution
    UNION ALL BY NAME
    SELECT 'tier_totals' AS report, * RENAME (suppression_flag AS row_key) FROM $tier_totals
    UNION ALL BY NAME
    SELECT 'enrollment_coverage' AS report, suppression_flag || '|' || subject AS row_key,
           * EXCLUDE (suppression_flag, subject)
    FROM $enrollment_coverage
    UNION ALL BY NAME
    SELECT 'suppression_bias' AS report, * RENAME (subject AS row_key) FROM $suppression_bias
    UNION ALL BY NAME
    SELECT 'rate_distribution' AS report, * RENAME (subject AS row_key) FROM $rate_distribution
    UNION ALL BY NAME
    SELECT 'suppression_by_size' AS report, * RENAME (size_bucket AS row_key) FROM $suppression_by_size
    UNION ALL BY NAME
    SELECT 'tier_median_comparison' AS report, subject || '|' || suppression_flag AS row_key,
           * EXCLUDE (suppression_flag, subject)
    FROM $tier_median_comparison
    UNION ALL BY NAME
    SELECT 'example_schools' AS report, "position" || '|' || pick_no AS row_key, pct_prof, enrollment
    FROM $example_schools
)
SELECT *
FROM (SELECT report, row_key, COLUMNS(* EXCLUDE (report, row_key))::DOUBLE FROM reports)
UNPIVOT (figure FOR measure IN (COLUMNS(* EXCLUDE (report, row_key))))
