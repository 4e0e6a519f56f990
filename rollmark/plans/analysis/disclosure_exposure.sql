-- Repeated subtraction, cell by cell. Each step lists the cells still hidden and marks those alone under a total.
WITH RECURSIVE totals AS (
    FROM $subject_results WHERE subgroup = 'All' AND pct_proficient IS NOT NULL
), hidden AS (
    SELECT school_code, subject, grade
    FROM $int_school_subject_grade
    WHERE school_code IS NOT NULL
    GROUP BY ALL
    HAVING bool_and(is_suppressed)
), steps AS (
    SELECT *,
           EXISTS (FROM totals AS t WHERE agency_type = 'School' AND t.grade = 'All'
                   AND t.school_code = h.school_code AND t.subject = h.subject) AS under_school,
           EXISTS (FROM totals AS t WHERE agency_type = 'District' AND t.grade = h.grade
                   AND t.school_code = left(h.school_code, 6) AND t.subject = h.subject) AS under_district,
           0 AS step, false AS exposed
    FROM hidden AS h
    UNION ALL
    SELECT school_code, subject, grade, under_school, under_district, step + 1,
           (under_school AND count(*) OVER (PARTITION BY school_code, subject) = 1)
               OR (under_district AND count(*) OVER (PARTITION BY left(school_code, 6), subject, grade) = 1)
    FROM (FROM steps QUALIFY NOT exposed AND (step = 0 OR bool_or(exposed) OVER ()))
)
SELECT school_code, subject, grade, bool_or(exposed) AS is_exposed, max(step) FILTER (exposed) AS exposed_round
FROM steps
GROUP BY ALL
