-- Distinct schools, districts and schools with a rate per subject label.
SELECT subject_raw, count(DISTINCT school_code) AS n_schools, count(DISTINCT left(school_code, 6)) AS n_districts,
       count(DISTINCT school_code) FILTER (rate IS NOT NULL) AS n_scored_schools
FROM $school_results
GROUP BY subject_raw
