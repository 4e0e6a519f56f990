-- The lengths of the school code on each side of the join.
WITH sides(side, lengths) AS (
    SELECT 'enrollment', list(length(school_code)) FROM $stg_enrollment
    UNION ALL SELECT 'assessments (school-level only)', list(length(school_code)) FROM $school_results
)
SELECT side, list_min(lengths) AS min_len, list_max(lengths) AS max_len,
       coalesce(list_unique(lengths), 0)::BIGINT AS n_distinct_lens
FROM sides
