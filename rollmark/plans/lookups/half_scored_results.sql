-- The results with exactly one of the two scores behind a rate.
SELECT * FROM $stg_assessments WHERE list_count([pct_advanced, pct_proficient_only]) = 1
