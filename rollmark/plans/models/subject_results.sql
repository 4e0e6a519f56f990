-- The staged ELA and Math results of every level, grade and subgroup, with their subject and rate.
SELECT *, if(subject_raw = 'ELA', 'ELA', 'Math') AS subject, pct_advanced + pct_proficient_only AS pct_proficient,
       regexp_full_match(grade, '0[3-8]') AS is_tested_grade
FROM $stg_assessments
WHERE subject_raw IN ('ELA', 'Mathematics')
