-- Enrollment rows whose code was not listed last year.
SELECT *
FROM $stg_enrollment ANTI JOIN (WITH raw_enrollment AS (FROM prior_enrollment) FROM $stg_enrollment) USING (school_code)
