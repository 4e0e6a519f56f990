-- Each district's students up to grade 5 and from grade 6.
SELECT left(school_code, 6) AS district_code, if(grade < '06', 'elementary', 'middle') AS stage,
       sum(enrollment)::BIGINT AS students
FROM $int_enrollment_long
GROUP BY ALL
