-- This year's cell keys without a rate, with what last year had for them.
WITH withheld AS (SELECT school_code, subject, grade
      FROM $int_school_subject_grade GROUP BY ALL HAVING bool_and(is_suppressed))
SELECT school_code, subject, grade, count(enrollment) > 0 AS was_expected,
       weighted_avg(pct_proficient, enrollment) AS prior_rate
FROM withheld LEFT JOIN $prior_cells USING (school_code, subject, grade)
GROUP BY school_code, subject, grade
