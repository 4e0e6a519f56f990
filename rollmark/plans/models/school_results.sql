-- The staged results of schools, of any subject, grade or subgroup, with their rate.
SELECT *, pct_advanced + pct_proficient_only AS rate FROM $stg_assessments WHERE agency_type = 'School'
