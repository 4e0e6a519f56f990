-- The failures of each declared test.
WITH enrollment AS $stg_enrollment, cells AS $int_school_subject_grade, mart AS $school_subject_proficiency,
mart_tests(test_name, column_names, failures) AS (
    SELECT 'not_null', 'school_code', count(*) - count(school_code) FROM mart
    UNION ALL SELECT 'not_null', 'subject', count(*) - count(subject) FROM mart
    UNION ALL SELECT 'not_null', 'suppression_flag', count(*) - count(suppression_flag) FROM mart
    UNION ALL SELECT 'accepted_values', 'subject', count(DISTINCT subject)
    FROM mart WHERE subject NOT IN ('ELA', 'Math')
    UNION ALL SELECT 'accepted_values', 'suppression_flag', count(DISTINCT suppression_flag) FROM mart
              WHERE suppression_flag NOT IN ('Complete', 'Partial', 'Severely Suppressed', 'No Data')
    UNION ALL SELECT 'accepted_range', 'pct_proficient', count(*) FROM mart
              WHERE pct_proficient NOT BETWEEN -1e-9 AND 100 + 1e-9
    UNION ALL SELECT 'null_iff_no_data', 'pct_proficient', count(*) FROM mart
              WHERE (pct_proficient IS NULL) <> (suppression_flag = 'No Data')
    UNION ALL SELECT 'unique_combination', 'school_code,subject', count(*)
              FROM (SELECT 1 FROM mart GROUP BY school_code, subject HAVING count(*) > 1)
), tests AS (
    SELECT 'school_subject_proficiency' AS model, * FROM mart_tests
    UNION ALL SELECT 'stg_enrollment', 'not_null', 'school_code', count(*) - count(school_code) FROM enrollment
    UNION ALL SELECT 'stg_enrollment', 'unique', 'school_code', count(*) FROM $check_unique
    UNION ALL SELECT 'int_school_subject_grade', 'unique_combination', 'school_code,subject,grade', count(*)
              FROM (SELECT 1 FROM cells GROUP BY school_code, subject, grade HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM tests
