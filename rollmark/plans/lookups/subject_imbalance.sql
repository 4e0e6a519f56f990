-- The distance between the two rates of schools that are Complete in both subjects.
SELECT school_code, max(pct_proficient) - min(pct_proficient) AS distance_pp
FROM $school_subject_proficiency
WHERE suppression_flag = 'Complete'
GROUP BY school_code
HAVING count(*) = 2
