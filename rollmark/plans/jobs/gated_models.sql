-- What a gated build makes of each model. Each model with tests is needed by all that come after it.
WITH models AS (
    SELECT layer AS model, n, count(*) FILTER (NOT passed) AS failed,
           list_position(['stg_assessments', 'stg_enrollment', 'int_enrollment_long', 'int_school_subject_grade',
                          'school_subject_proficiency'], layer) AS step
    FROM $layer_row_counts LEFT JOIN $model_tests AS tests ON tests.model = layer
    WHERE NOT starts_with(layer, 'raw_')
    GROUP BY layer, n
), gated AS (
    SELECT *, sum(failed) OVER (ORDER BY step) > failed AS is_skipped FROM models
)
SELECT model, CASE WHEN is_skipped THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(is_skipped, NULL, n) AS n_rows, if(is_skipped, NULL, failed) AS failed_tests
FROM gated
