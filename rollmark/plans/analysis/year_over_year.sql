-- Last year's mart and this year's, side by side.
WITH years AS (
    SELECT school_code, subject, earlier.suppression_flag AS prior_flag, later.suppression_flag AS current_flag,
           earlier.pct_proficient AS prior_rate, later.pct_proficient AS current_rate,
           if(prior_flag = 'Complete' AND current_flag = 'Complete', current_rate - prior_rate, NULL) AS change
    FROM $prior_mart AS earlier FULL JOIN $school_subject_proficiency AS later USING (school_code, subject)
)
SELECT school_code, subject,
       CASE WHEN prior_flag IS NULL THEN 'new' WHEN current_flag IS NULL THEN 'gone'
            WHEN prior_flag = current_flag THEN 'same_tier' ELSE 'tier_changed' END AS status,
       prior_flag, current_flag, prior_rate, current_rate, round(change + sign(change) * 1e-9, 2) + 0 AS change_pp
FROM years
WHERE school_code IS NOT NULL
