-- The layers that exist after each step, with the counts of a full build.
WITH merged AS $merge_revisions,
built AS (SELECT *, (SELECT count(*) FROM $school_subject_proficiency WHERE suppression_flag = 'Complete') AS complete
          FROM $layer_row_counts),
revised AS (SELECT *, (SELECT count(*) FROM $revised_mart WHERE suppression_flag = 'Complete')
            FROM (WITH raw_assessments AS (FROM merged) FROM $layer_row_counts)),
stages AS (
    SELECT 'loaded' AS stage, *, layer LIKE 'raw%' AS present FROM built
    UNION ALL SELECT 'built', *, true FROM built
    UNION ALL SELECT 'revised', *, true FROM revised
    UNION ALL SELECT 'other', *, false FROM built
)
SELECT stage, layer,
       CASE WHEN NOT present THEN 'missing' WHEN layer[:3] IN ('stg', 'int') THEN 'view' ELSE 'table' END AS relation_kind,
       if(present, n, NULL) AS n,
       if(present AND layer = 'school_subject_proficiency', complete, NULL) AS n_complete
FROM stages
