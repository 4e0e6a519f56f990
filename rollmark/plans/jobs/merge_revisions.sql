-- The raw results that no valid revision concerns, and the winning revisions that are upserts.
WITH winners AS (
    SELECT DISTINCT ON (full_code, education_agency_type, indicator_subtype, grade_level, report_subgroup) *
    FROM $valid_revisions
    ORDER BY issued_at DESC, revision_id DESC
)
SELECT raw_assessments.*
FROM raw_assessments
ANTI JOIN winners USING (full_code, education_agency_type, indicator_subtype, grade_level, report_subgroup)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, received_at, change_type) FROM winners WHERE change_type = 'upsert'
