-- Published district totals beside the rates of the district's reported cells.
WITH published AS (
    SELECT school_code AS district_code, subject, grade, count(*) AS n, avg(pct_proficient) AS rate
    FROM $subject_results
    WHERE agency_type = 'District' AND subgroup = 'All' AND is_tested_grade
      AND school_code IS NOT NULL AND pct_proficient IS NOT NULL
    GROUP BY ALL
), rebuilt AS (
    SELECT left(school_code, 6) AS district_code, subject, grade, count(*) AS n,
           weighted_avg(pct_proficient, enrollment) AS rate
    FROM $int_school_subject_grade
    WHERE NOT is_suppressed
    GROUP BY ALL
)
SELECT district_code, subject, grade, coalesce(published.n, 0) AS n_published, coalesce(rebuilt.n, 0) AS n_cells,
       published.rate AS published_rate, rebuilt.rate AS rebuilt_rate,
       round(rebuilt_rate - published_rate + sign(rebuilt_rate - published_rate) * 1e-9, 2) + 0 AS difference_pp
FROM published FULL JOIN rebuilt USING (district_code, subject, grade)
