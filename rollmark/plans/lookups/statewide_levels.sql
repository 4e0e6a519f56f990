-- The state totals with all four performance levels.
SELECT indicator_subtype AS subject_raw, grade_level AS grade, report_subgroup AS subgroup,
       below_basic AS pct_below_basic, basic AS pct_basic, proficient AS pct_proficient, advanced AS pct_advanced
FROM raw_assessments
WHERE education_agency_type = 'State'
