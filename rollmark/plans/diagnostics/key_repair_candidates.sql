-- The pairs of unmatched codes that fit, by brute force.
WITH sides AS (
    SELECT school_code AS code, true AS is_enrolled FROM $stg_enrollment
    UNION SELECT school_code, false FROM $school_results
), unmatched AS (
    SELECT *, translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM sides
    QUALIFY count(*) OVER (PARTITION BY code) = 1
)
SELECT e.code AS enrollment_code, r.code AS result_code,
       if(e.plain = r.plain, 'case_or_space', 'lost_first_character') AS repair,
       count(*) OVER (PARTITION BY e.code) AS n_candidates
FROM unmatched AS e JOIN unmatched AS r ON e.plain IN (r.plain, substr(r.plain, 2))
WHERE e.is_enrolled AND NOT r.is_enrolled
