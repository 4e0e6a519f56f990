-- Every raw result under its staged column names. NaN and infinite scores become null.
SELECT full_code AS school_code, school_name, district_name, education_agency_type AS agency_type,
       indicator_subtype AS subject_raw, grade_level AS grade, report_subgroup AS subgroup,
       if(isfinite(advanced), advanced, NULL) AS pct_advanced,
       if(isfinite(proficient), proficient, NULL) AS pct_proficient_only,
       if(isfinite(indicator_value), indicator_value, NULL) AS indicator_value_raw
FROM raw_assessments
