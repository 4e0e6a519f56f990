-- The revisions with a known change type and a whole key.
SELECT *
FROM assessment_revisions
WHERE change_type IN ('upsert', 'delete')
  AND COLUMNS(['full_code', 'education_agency_type', 'indicator_subtype', 'grade_level', 'report_subgroup']) IS NOT NULL
