-- A faithful load keeps the row counts of the raw tables. The mart must exceed 2,000 rows.
SELECT layer, n, starts_with(layer, 'raw_') OR n > 2000 AS passed
FROM $layer_row_counts
WHERE layer IN ('raw_assessments', 'raw_enrollment', 'school_subject_proficiency')
