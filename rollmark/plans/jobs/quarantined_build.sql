-- The mart of the rows that survive quarantine.
WITH schools AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM $stg_enrollment WHERE length(school_code) = 9)
    QUALIFY count(*) OVER (PARTITION BY school_code) = 1
), results AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM $relevant_assessments WHERE coalesce(pct_proficient, 0) BETWEEN -1e-9 AND 100 + 1e-9)
    QUALIFY count(*) OVER (PARTITION BY school_code, subject, grade) = 1
), cells AS (
    SELECT * RENAME (pct_proficient AS rate)
    FROM (SELECT DISTINCT * FROM $expected_universe SEMI JOIN schools USING (school_code))
    LEFT JOIN results USING (school_code, subject, grade)
)
SELECT * FROM $mart_of_cells
