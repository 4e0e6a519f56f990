-- Keys in two or more rows of the staged results, the cells or the mart.
WITH keys AS (
    SELECT 'stg_assessments' AS model, school_code, agency_type, subject_raw AS subject, grade, subgroup
    FROM $stg_assessments
    UNION ALL BY NAME
    SELECT 'int_school_subject_grade' AS model, school_code, subject, grade FROM $int_school_subject_grade
    UNION ALL BY NAME
    SELECT 'school_subject_proficiency' AS model, school_code, subject FROM $school_subject_proficiency
)
SELECT *, count(*) AS n FROM keys GROUP BY ALL HAVING count(*) > 1
