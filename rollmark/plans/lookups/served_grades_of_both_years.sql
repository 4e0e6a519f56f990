-- The served grades of last year and of this year.
SELECT 'prior' AS year, * FROM (WITH raw_enrollment AS (FROM prior_enrollment) FROM $int_enrollment_long)
UNION ALL
SELECT 'current', * FROM $int_enrollment_long
