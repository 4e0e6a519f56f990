-- Results per agency type.
SELECT agency_type, count(*) AS n_rows FROM $stg_assessments GROUP BY ALL
