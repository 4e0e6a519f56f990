-- Enrollment rows without a school result, with the served grades of their code.
SELECT school_code, coalesce(n, 0) AS grades_3_to_8_in_universe
FROM $stg_enrollment
ANTI JOIN $school_results USING (school_code)
LEFT JOIN (SELECT school_code, count(*) AS n FROM $int_enrollment_long GROUP BY school_code) USING (school_code)
