-- Schools with two or more school names or district names.
WITH names AS (
    SELECT school_code, column_name, name, count(*) AS n
    FROM (SELECT school_code, school_name, district_name FROM $school_results WHERE school_code IS NOT NULL)
    UNPIVOT (name FOR column_name IN (school_name, district_name))
    GROUP BY ALL
)
SELECT school_code, column_name, count(*) AS n_names, first(name ORDER BY n DESC, name) AS usual_name,
       max(n) AS usual_rows, (sum(n) - max(n))::BIGINT AS other_rows
FROM names
GROUP BY ALL
HAVING count(*) > 1
