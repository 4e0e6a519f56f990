-- Served grades and students of both years in one row.
SELECT count(*) FILTER (year = 'prior') AS prior_classes,
       coalesce(sum(enrollment) FILTER (year = 'prior'), 0)::BIGINT AS prior_students,
       count(*) FILTER (year = 'current') AS current_classes,
       coalesce(sum(enrollment) FILTER (year = 'current'), 0)::BIGINT AS current_students
FROM $served_grades_of_both_years
