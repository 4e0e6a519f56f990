-- The quarantine and the mart of two full quarantined builds, before and after the corrections.
WITH merged AS $merge_revisions,
old_keys AS (SELECT *, true AS was_held FROM $quarantined_keys),
new_keys AS (WITH raw_assessments AS (FROM merged) SELECT *, true AS is_held FROM $quarantined_keys),
remaining AS (
    WITH raw_assessments AS (FROM merged)
    SELECT DISTINCT school_code, subject, grade, true AS remains FROM $relevant_assessments
),
later AS (WITH raw_assessments AS (FROM merged) FROM $quarantined_build)
SELECT school_code, subject, grade,
       CASE WHEN was_held IS NULL THEN 'new' WHEN is_held THEN 'held' WHEN remains THEN 'released' ELSE 'withdrawn' END
           AS status,
       earlier.suppression_flag AS old_flag, later.suppression_flag AS new_flag,
       earlier.pct_proficient AS old_rate, later.pct_proficient AS new_rate
FROM (FROM old_keys FULL JOIN new_keys USING (school_code, subject, grade))
LEFT JOIN remaining USING (school_code, subject, grade)
LEFT JOIN $quarantined_build AS earlier USING (school_code, subject)
LEFT JOIN later USING (school_code, subject)
