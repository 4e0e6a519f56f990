-- The students of both years in the districts of both years.
SELECT district_code, earlier.students AS prior_students, later.students AS current_students
FROM (WITH raw_enrollment AS (FROM prior_enrollment) FROM $district_students) AS earlier
JOIN $district_students AS later USING (district_code)
