-- Schools per bin of five points, with one bin on each side for rates out of range.
WITH rates AS (
    SELECT subject, round(pct_proficient, 9) AS rate FROM $school_subject_proficiency WHERE grades_with_data > 0
), marks AS (
    SELECT subject, rate, false AS is_median FROM rates
    UNION ALL
    SELECT subject, round(median(rate), 9), true FROM rates GROUP BY subject
), binned AS (
    SELECT *, CASE WHEN rate < 0 THEN -1 WHEN rate > 100 THEN 20 ELSE least(floor(rate / 5), 19) END::INT AS bin_no
    FROM marks
), bins AS (
    SELECT subject, unnest(range(-1, 21))::INT AS bin_no FROM (SELECT DISTINCT subject FROM rates)
)
SELECT subject, bin_no, count(*) FILTER (NOT is_median) AS n_schools, count(*) FILTER (is_median) > 0 AS holds_median
FROM bins LEFT JOIN binned USING (subject, bin_no)
GROUP BY subject, bin_no
