-- Schools per tier and subject, with the tier's share of the subject.
WITH mart AS (SELECT *, count(*) OVER (PARTITION BY subject) AS in_subject FROM $school_subject_proficiency)
SELECT suppression_flag, subject, count(*) AS n_schools,
       round(100 * count(*) / max(in_subject) + 1e-9, 1) AS pct_of_subject
FROM mart
GROUP BY ALL
ORDER BY subject, suppression_flag
