-- The share of distinct enrollment codes that occur among school results.
WITH codes AS (SELECT DISTINCT school_code FROM $stg_enrollment WHERE school_code IS NOT NULL),
counts AS (
    SELECT count(*) AS enrollment_schools,
           count(*) FILTER (school_code IN (SELECT school_code FROM $school_results)) AS matched
    FROM codes
)
SELECT *, round(100 * matched / greatest(enrollment_schools, 1) + 1e-9, 1) AS match_pct,
       100 * matched / greatest(enrollment_schools, 1) >= 95 AS passed
FROM counts
