-- The mart, stated over the listed cells rather than over tallies.
WITH cells AS (SELECT * RENAME (pct_proficient AS rate) FROM $int_school_subject_grade)
SELECT * FROM $mart_of_cells
