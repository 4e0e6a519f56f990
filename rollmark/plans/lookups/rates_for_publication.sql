-- Rates to one decimal for Complete schools and to whole points for others.
SELECT school_code, subject, suppression_flag,
       round(pct_proficient + sign(pct_proficient) * 1e-9, if(suppression_flag = 'Complete', 1, 0)) AS pct_proficient
FROM $school_subject_proficiency
