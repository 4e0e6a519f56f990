-- The sum, extremes and mean of the head counts of each grade.
SELECT grade, sum(enrollment)::BIGINT AS students, min(enrollment) AS smallest, max(enrollment) AS largest,
       avg(enrollment) AS mean
FROM $int_enrollment_long
GROUP BY grade
