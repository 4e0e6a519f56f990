-- The students of each served grade: the higher figure of a school listed twice, and the sum of those without a code.
SELECT school_code, grade, if(school_code IS NULL, sum(enrollment), max(enrollment))::BIGINT AS students
FROM $int_enrollment_long
GROUP BY school_code, grade
