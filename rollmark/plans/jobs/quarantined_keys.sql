-- The result keys with a rate out of range, or with several different rows in range.
SELECT school_code, subject, grade
FROM (SELECT DISTINCT *, coalesce(pct_proficient, 0) BETWEEN -1e-9 AND 100 + 1e-9 AS fits FROM $relevant_assessments)
WHERE school_code IS NOT NULL
GROUP BY ALL
HAVING NOT bool_and(fits) OR count(*) > 1
