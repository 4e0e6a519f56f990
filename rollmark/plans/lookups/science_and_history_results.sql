-- The all-students rates of schools in Science and History.
SELECT school_code, subject_raw, grade, rate AS pct_proficient
FROM $school_results
WHERE subject_raw IN ('Science', 'History') AND subgroup = 'All'
