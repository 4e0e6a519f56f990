-- Per school name: whether it has two mart rows, and whether all are Complete.
SELECT school_name, count(*) AS n_rows, count(*) = 2 AS count_ok, bool_and(suppression_flag = 'Complete') AS all_match
FROM $school_subject_proficiency
WHERE school_name IS NOT NULL
GROUP BY school_name
