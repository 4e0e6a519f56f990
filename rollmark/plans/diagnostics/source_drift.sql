-- Rows and missing scores per label of the all-students results of both years.
WITH years AS (
    SELECT *, false AS is_current FROM (WITH raw_assessments AS (FROM prior_assessments) FROM $stg_assessments)
    UNION ALL SELECT *, true FROM $stg_assessments
), labels AS (
    SELECT unnest(['agency_type', 'subject_raw', 'grade']) AS column_name,
           unnest([agency_type, subject_raw, grade]) AS category,
           is_current, pct_advanced + pct_proficient_only IS NULL AS is_blank
    FROM years
    WHERE subgroup = 'All'
)
SELECT column_name, category,
       CASE WHEN bool_and(is_current) THEN 'new' WHEN bool_or(is_current) THEN 'kept' ELSE 'gone' END AS status,
       count(*) FILTER (NOT is_current) AS prior_n, count(*) FILTER (is_current) AS current_n,
       count(*) FILTER (is_blank AND NOT is_current) AS prior_missing,
       count(*) FILTER (is_blank AND is_current) AS current_missing
FROM labels
GROUP BY ALL
