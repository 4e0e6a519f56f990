-- The students of each district code.
SELECT left(school_code, 6) AS district_code, sum(enrollment)::BIGINT AS students
FROM $int_enrollment_long
WHERE school_code IS NOT NULL
GROUP BY ALL
