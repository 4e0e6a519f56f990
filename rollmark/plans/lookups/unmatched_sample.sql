-- The first five enrollment schools without results.
SELECT * FROM $unmatched_keys ORDER BY school_code LIMIT 5
