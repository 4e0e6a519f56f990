-- The cells with a school code. `rate` is null unless it lies between 0 and 100.
SELECT *, if(pct_proficient BETWEEN -1e-9 AND 100 + 1e-9, pct_proficient, NULL) AS rate
FROM $int_school_subject_grade
WHERE school_code IS NOT NULL
