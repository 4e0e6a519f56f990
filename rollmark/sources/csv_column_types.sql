-- The narrowest type that holds all non-empty fields of each column of each file.
WITH cells AS (
    SELECT file_name, unnest(range(1, len(header) + 1))::INT AS column_no, unnest(header) AS column_name,
           if(record_no = 0, NULL, unnest(fields)) AS field
    FROM $csv_records
    WHERE len(fields) = len(header)
)
SELECT file_name, column_no, column_name,
       CASE WHEN count(nullif(field, '')) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(field, '|-?(0|[1-9][0-9]{0,17})')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '|-?(0|[1-9][0-9]{0,17})(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(nullif(field, '')) AS n_values, count(*) FILTER (field = '') AS n_empty
FROM cells
GROUP BY ALL
