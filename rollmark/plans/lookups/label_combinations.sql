-- The combinations of labels that occur.
SELECT DISTINCT agency_type, subject_raw, grade, subgroup FROM $stg_assessments
