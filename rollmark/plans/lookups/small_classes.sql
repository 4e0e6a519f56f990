-- Served grades of fewer than ten students per county.
SELECT left(school_code, 2) AS county_code, count(*) AS n_classes, count(*) FILTER (enrollment < 10) AS n_small,
       (sum(enrollment) FILTER (enrollment < 10))::BIGINT AS students_in_small
FROM $int_enrollment_long
GROUP BY ALL
