-- Labels outside their lists, with their number of rows.
WITH mart AS $school_subject_proficiency, staged AS $stg_assessments,
offending(model, column_name, bad_value) AS (
    SELECT 'school_subject_proficiency', 'subject', subject FROM mart WHERE subject NOT IN ('ELA', 'Math')
    UNION ALL SELECT 'school_subject_proficiency', 'suppression_flag', suppression_flag FROM mart
              WHERE suppression_flag NOT IN ('Complete', 'Partial', 'Severely Suppressed', 'No Data')
    UNION ALL SELECT 'stg_assessments', 'agency_type', agency_type FROM staged
              WHERE agency_type NOT IN ('School', 'District', 'State')
    UNION ALL SELECT 'stg_assessments', 'subject_raw', subject_raw FROM staged
              WHERE subject_raw NOT IN ('ELA', 'Mathematics', 'Science', 'History', 'Composite')
    UNION ALL SELECT 'stg_assessments', 'grade', grade FROM staged
              WHERE grade NOT IN ('03', '04', '05', '06', '07', '08', 'HS', 'All')
)
SELECT *, count(*) AS n FROM offending GROUP BY ALL
