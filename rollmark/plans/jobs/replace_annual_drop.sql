-- The layer counts of last year's tables, then twice those of this year's.
SELECT 1 AS load_no, *
FROM (WITH raw_assessments AS (FROM prior_assessments), raw_enrollment AS (FROM prior_enrollment)
      FROM $layer_row_counts)
UNION ALL
SELECT unnest([2, 3]), * FROM $layer_row_counts
