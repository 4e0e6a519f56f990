-- Whole head counts of grades 3 to 8 under the compound school code, without total lines.
WITH numbers AS (
    SELECT district_code,
           list_transform(
               list_transform(
                   [site_code, gr_03, gr_04, gr_05, gr_06, gr_07, gr_08],
                   lambda x: if(abs(x - trunc(x)) = 0.5, 2 * round(x / 2), round(x))),
               lambda x: CASE WHEN abs(x) <= 2e9 THEN x::BIGINT END) AS n
    FROM raw_enrollment
)
SELECT district_code || left(repeat('0', 3 - length(n[1]::VARCHAR)) || n[1], 3) AS school_code,
       n[2] AS grade_03, n[3] AS grade_04, n[4] AS grade_05, n[5] AS grade_06, n[6] AS grade_07, n[7] AS grade_08
FROM numbers
WHERE n[1] IS NOT NULL
