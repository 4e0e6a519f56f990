-- The least name under each district code.
SELECT school_code AS district_code, min(district_name) AS district_name
FROM $stg_assessments
WHERE agency_type = 'District'
GROUP BY ALL
