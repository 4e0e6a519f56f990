-- For each enrollment row, the school results that share its site and those that share its code, summed per site.
WITH results AS (SELECT school_code, right(school_code, 3) AS site FROM $school_results),
enrolled AS (SELECT school_code, right(school_code, 3) AS site FROM $stg_enrollment WHERE school_code IS NOT NULL)
SELECT site, count(DISTINCT school_code) AS n_schools, count(*) AS enrollment_rows,
       coalesce(max(same_site), 0) AS result_rows, coalesce(sum(same_site), 0)::BIGINT AS pairs_by_site,
       coalesce(sum(same_code), 0)::BIGINT AS pairs_by_full_key
FROM enrolled
LEFT JOIN (SELECT site, count(*) AS same_site FROM results GROUP BY site) USING (site)
LEFT JOIN (SELECT school_code, count(*) AS same_code FROM results GROUP BY school_code) USING (school_code)
GROUP BY site
