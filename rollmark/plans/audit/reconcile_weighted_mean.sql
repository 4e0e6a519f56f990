-- Each school's rate as the sum of its cells' contributions, beside the mart's.
WITH summed AS (SELECT school_code, subject, sum(contribution_pp) AS rate FROM $weighted_contributions GROUP BY ALL)
SELECT school_code, subject, round(rate + sign(rate) * 1e-9, 4) AS manual_calc,
       round(pct_proficient + sign(pct_proficient) * 1e-9, 4) AS mart_value,
       round(rate - pct_proficient, 6) + 0 AS difference
FROM $school_subject_proficiency JOIN summed USING (school_code, subject)
