-- The advanced among the proficient of each result in scope.
SELECT school_code, subject, grade, if(pct_proficient = 0, NULL, pct_advanced / pct_proficient) AS advanced_share
FROM $subject_results
WHERE agency_type = 'School' AND subgroup = 'All' AND is_tested_grade
