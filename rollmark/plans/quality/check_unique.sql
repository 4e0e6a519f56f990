-- School codes in two or more enrollment rows.
SELECT school_code, count(*) AS n FROM $stg_enrollment GROUP BY school_code HAVING count(school_code) > 1
