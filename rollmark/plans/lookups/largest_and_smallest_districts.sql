-- The ten districts with the most students and the ten with the fewest.
SELECT extreme, district_code, students,
       (row_number() OVER (PARTITION BY extreme ORDER BY score, district_code))::INT AS place
FROM (SELECT *, unnest(['largest', 'smallest']) AS extreme, unnest([-students, students]) AS score
      FROM $district_students)
QUALIFY place <= 10
