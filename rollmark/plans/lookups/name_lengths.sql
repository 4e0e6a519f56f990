-- Results per length of the school name.
SELECT length(school_name) AS name_length, count(*) AS n_rows
FROM raw_assessments WHERE school_name IS NOT NULL GROUP BY ALL
