-- Each subject label with its rows and the subject it counts as.
SELECT subject_raw, count(*) AS n_rows, MAP {'ELA': 'ELA', 'Mathematics': 'Math'}[subject_raw] AS subject
FROM $stg_assessments
GROUP BY subject_raw
