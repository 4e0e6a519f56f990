-- One row per line of the sheet and grade.
WITH entries AS (
    SELECT district_code, round_even(site_code, 0) AS site,
           unnest(['03', '04', '05', '06', '07', '08', '09', '10', '11', '12']) AS grade,
           round_even(unnest([gr_03, gr_04, gr_05, gr_06, gr_07, gr_08, gr_09, gr_10, as_gr_11, gr_12]), 0) AS n
    FROM raw_enrollment
)
SELECT district_code, if(abs(site) <= 2e9, site, NULL)::BIGINT AS site, grade,
       if(abs(n) <= 2e9, n, NULL)::BIGINT AS students
FROM entries
