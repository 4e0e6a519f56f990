-- The cells rolled up to districts, counties and the state.
WITH placed AS (
    SELECT unnest(['district', 'county', 'state']) AS area_level,
           unnest([left(school_code, 6), left(school_code, 2), NULL]) AS area_code,
           subject, enrollment, pct_proficient AS rate
    FROM $int_school_subject_grade
)
SELECT area_level, area_code, subject, count(rate) AS cells_with_data, count(*) AS cells_in_universe,
       weighted_avg(rate, enrollment) AS pct_proficient,
       sum(if(rate IS NULL, NULL, enrollment))::BIGINT AS enrollment_with_data,
       sum(enrollment)::BIGINT AS enrollment_in_universe,
       CASE WHEN count(rate) = count(*) THEN 'Complete'
            WHEN 2 * count(rate) >= count(*) THEN 'Partial'
            WHEN count(rate) > 0 THEN 'Severely Suppressed'
            ELSE 'No Data' END AS suppression_flag
FROM placed
WHERE area_code IS NOT NULL OR area_level = 'state'
GROUP BY area_level, area_code, subject
