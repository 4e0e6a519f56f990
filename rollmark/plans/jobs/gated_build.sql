-- A gated build of last year's tables and one of this year's.
SELECT 'prior' AS drop_name, *
FROM (WITH raw_assessments AS (FROM prior_assessments), raw_enrollment AS (FROM prior_enrollment) FROM $gated_models)
UNION ALL
SELECT 'current', * FROM $gated_models
