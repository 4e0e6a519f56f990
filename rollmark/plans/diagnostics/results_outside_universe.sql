-- The results in scope that match no expected row.
SELECT school_code, subject, grade, pct_proficient,
       CASE WHEN school_code IS NULL THEN 'null_code'
            WHEN school_code IN (SELECT school_code FROM $stg_enrollment) THEN 'unserved_grade'
            ELSE 'unknown_school' END AS reason
FROM $relevant_assessments ANTI JOIN $expected_universe USING (school_code, subject, grade)
