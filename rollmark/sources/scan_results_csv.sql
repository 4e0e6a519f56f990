-- The typed records of the files that have each required header once, if they are as wide as their header.
WITH loadable AS (
    SELECT file_name,
           list_transform(
               ['FullCode', 'SchoolName', 'DistrictName', 'EducationAgencyType', 'IndicatorSubtype', 'GradeLevel',
                'ReportSubgroup', 'BelowBasic', 'Basic', 'Proficient', 'Advanced', 'IndicatorValue'],
               lambda name: {
                   text: nullif(fields[list_position(header, name)], ''),
                   fits: name LIKE '%Basic' OR len(list_filter(header, lambda other: other = name)) = 1
               }) AS picked,
           list_transform(picked, lambda field: field.text) AS texts,
           list_transform(texts, lambda x: if(regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?'), x, NULL)::DOUBLE) AS numbers
    FROM $csv_records
    WHERE record_no > 0 AND len(fields) = len(header)
)
SELECT file_name, texts[1] AS full_code, texts[2] AS school_name, texts[3] AS district_name,
       texts[4] AS education_agency_type, texts[5] AS indicator_subtype, texts[6] AS grade_level,
       texts[7] AS report_subgroup, numbers[8] AS below_basic, numbers[9] AS basic, numbers[10] AS proficient,
       numbers[11] AS advanced, numbers[12] AS indicator_value
FROM loadable
WHERE list_bool_and(list_transform(picked, lambda field: field.fits))
