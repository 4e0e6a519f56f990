-- Nulls in the columns that identify a row.
WITH filled(model, column_name, n_rows, n_filled) AS (
    SELECT 'stg_enrollment', 'school_code', count(*), count(school_code) FROM $stg_enrollment
    UNION ALL
    SELECT 'school_subject_proficiency', unnest(['school_code', 'subject', 'suppression_flag']), count(*),
           unnest([count(school_code), count(subject), count(suppression_flag)])
    FROM $school_subject_proficiency
    UNION ALL
    SELECT 'stg_assessments', unnest(['school_code', 'agency_type', 'subject_raw', 'grade', 'subgroup']), count(*),
           unnest([count(school_code), count(agency_type), count(subject_raw), count(grade), count(subgroup)])
    FROM $stg_assessments
)
SELECT model, column_name, n_rows, n_rows - n_filled AS n_null, n_rows = n_filled AS passed FROM filled
