-- What each file contributes to the raw results.
WITH loaded AS (
    SELECT file_name, full_code, true AS is_row,
           education_agency_type = 'School' AND report_subgroup = 'All' AND indicator_subtype IN ('ELA', 'Mathematics')
               AND regexp_full_match(grade_level, '0[3-8]') AS in_scope
    FROM $scan_results_csv
)
SELECT file_name, count(is_row) AS n_rows, count(*) FILTER (in_scope) AS n_in_scope,
       count(DISTINCT full_code) FILTER (in_scope) AS n_schools
FROM assessment_files LEFT JOIN loaded USING (file_name)
GROUP BY file_name
