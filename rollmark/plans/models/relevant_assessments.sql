-- The results that count for the mart.
SELECT school_code, school_name, district_name, subject, grade, pct_proficient,
       pct_proficient IS NULL AS is_explicitly_suppressed
FROM $subject_results
WHERE agency_type = 'School' AND subgroup = 'All' AND is_tested_grade
