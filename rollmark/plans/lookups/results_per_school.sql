-- Each enrollment code with its number of school-level results.
SELECT schools.school_code, count(agency_type) AS n_results
FROM (SELECT DISTINCT school_code FROM $stg_enrollment) AS schools LEFT JOIN $school_results USING (school_code)
GROUP BY ALL
