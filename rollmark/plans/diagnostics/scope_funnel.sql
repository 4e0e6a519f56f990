-- Every staged result under the first rule that keeps it out of the mart.
WITH classified AS (
    SELECT CASE WHEN agency_type IS DISTINCT FROM 'School' THEN 'other_agency'
                WHEN (subject_raw IN ('ELA', 'Mathematics')) IS NOT TRUE THEN 'other_subject'
                WHEN regexp_full_match(grade, '0[3-8]') IS NOT TRUE THEN 'other_grade'
                WHEN subgroup IS DISTINCT FROM 'All' THEN 'other_subgroup'
                WHEN is_served IS NULL THEN 'not_expected'
                WHEN pct_advanced + pct_proficient_only IS NULL THEN 'missing_score'
                ELSE 'used' END AS outcome,
           count(*) OVER () AS n_all
    FROM $stg_assessments
    LEFT JOIN (SELECT DISTINCT school_code, grade, true AS is_served FROM $int_enrollment_long)
        USING (school_code, grade)
)
SELECT outcome, count(*) AS n_rows, round(100 * count(*) / max(n_all) + 1e-9, 1) AS pct_of_rows
FROM classified GROUP BY outcome
