-- Mart rows and cells with a rate outside 0 to 100.
SELECT model, school_code, subject, grade, pct_proficient
FROM (
    SELECT 'school_subject_proficiency' AS model, * FROM $school_subject_proficiency
    UNION ALL BY NAME
    SELECT 'int_school_subject_grade' AS model, * FROM $int_school_subject_grade
)
WHERE pct_proficient NOT BETWEEN -1e-9 AND 100 + 1e-9
