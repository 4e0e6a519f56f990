-- The mart per subgroup. Every served grade is expected for every subgroup.
WITH expected AS (
    SELECT *, unnest(['Economically Disadvantaged', 'IEP', 'ELL', 'Female', 'Male', 'Gifted', 'Migrant']) AS subgroup
    FROM $expected_universe
), published AS (
    SELECT school_code, subject, grade, subgroup, pct_proficient AS rate
    FROM $subject_results
    WHERE agency_type = 'School'
)
SELECT school_code, subject, subgroup, count(rate) AS grades_with_data, count(*) AS grades_in_universe,
       weighted_avg(rate, enrollment) AS pct_proficient,
       sum(if(rate IS NULL, NULL, enrollment))::BIGINT AS enrollment_with_data,
       sum(enrollment)::BIGINT AS enrollment_in_universe,
       CASE WHEN count(rate) = count(*) THEN 'Complete'
            WHEN 2 * count(rate) >= count(*) THEN 'Partial'
            WHEN count(rate) > 0 THEN 'Severely Suppressed'
            ELSE 'No Data' END AS suppression_flag
FROM expected LEFT JOIN published USING (school_code, subject, grade, subgroup)
GROUP BY school_code, subject, subgroup
