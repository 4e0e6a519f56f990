-- Raw enrollment rows, those without a usable site number, and those staged.
SELECT count(*) AS raw_n, count(*) FILTER ((abs(site_code) <= 2000000000.5) IS NOT TRUE) AS raw_null_school_code,
       (SELECT count(*) FROM $stg_enrollment) AS stg_n,
       raw_n - raw_null_school_code = (SELECT count(*) FROM $stg_enrollment) AS passed
FROM raw_enrollment
