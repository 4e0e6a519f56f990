-- Tier counts and their order, for the state and each county.
WITH mart AS $school_subject_proficiency,
areas(area_level, area_code, tier) AS (
    SELECT 'county', left(school_code, 2), suppression_flag FROM mart WHERE school_code IS NOT NULL
    UNION ALL SELECT 'state', NULL, suppression_flag FROM mart
    UNION ALL SELECT 'state', NULL, NULL
), counts AS (
    SELECT area_level, area_code, count(*) FILTER (tier = 'Complete') AS complete,
           count(*) FILTER (tier = 'Partial') AS partial, count(*) FILTER (tier = 'Severely Suppressed') AS severely,
           count(*) FILTER (tier = 'No Data') AS no_data
    FROM areas
    GROUP BY ALL
)
SELECT *, complete >= greatest(partial, severely, no_data) AS complete_is_largest,
       severely < partial AND partial < complete AS tiers_ascend
FROM counts
