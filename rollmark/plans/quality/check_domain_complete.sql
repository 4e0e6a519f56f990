-- The differences between observed and expected tiers, and between observed and expected subjects per district.
WITH named AS (FROM $stg_assessments WHERE district_name IS NOT NULL),
observed(column_name, district_name, domain_value) AS (
    SELECT 'subject_raw', district_name, subject_raw FROM named
    UNION SELECT 'suppression_flag', NULL, suppression_flag FROM $school_subject_proficiency
), expected(column_name, district_name, domain_value) AS (
    SELECT 'subject_raw', district_name, unnest(['ELA', 'Mathematics', 'Science', 'History', 'Composite']) FROM named
    UNION SELECT 'suppression_flag', NULL, unnest(['Complete', 'Partial', 'Severely Suppressed', 'No Data'])
)
SELECT *, 'missing' AS problem FROM (FROM expected EXCEPT FROM observed)
UNION ALL
SELECT *, 'extra' FROM (FROM observed EXCEPT FROM expected)
