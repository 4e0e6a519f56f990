-- One row per school and subject of a table `cells`, which the surrounding statement provides.
SELECT school_code, subject, min(school_name) AS school_name, min(district_name) AS district_name,
       count(rate) AS grades_with_data, count(*) AS grades_in_universe,
       weighted_avg(rate, enrollment) AS pct_proficient,
       sum(if(rate IS NULL, NULL, enrollment))::BIGINT AS enrollment_with_data,
       sum(enrollment)::BIGINT AS enrollment_in_universe,
       CASE WHEN count(rate) = count(*) THEN 'Complete'
            WHEN 2 * count(rate) >= count(*) THEN 'Partial'
            WHEN count(rate) > 0 THEN 'Severely Suppressed'
            ELSE 'No Data' END AS suppression_flag
FROM cells
GROUP BY school_code, subject
