-- The cells of last year's tables.
WITH raw_assessments AS (FROM prior_assessments), raw_enrollment AS (FROM prior_enrollment)
SELECT * FROM $int_school_subject_grade
