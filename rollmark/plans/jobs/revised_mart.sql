-- The mart rebuilt in full from the merged results.
WITH merged AS $merge_revisions
SELECT * FROM (WITH raw_assessments AS (FROM merged) SELECT * FROM $school_subject_proficiency)
