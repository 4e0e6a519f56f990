-- Head counts above zero and all others, before and after the universe is formed.
WITH counts(model, total_rows, positive_enrollment) AS (
    SELECT 'stg_enrollment', count(*), count(*) FILTER (enrollment > 0) FROM $head_count_entries
    UNION ALL SELECT 'int_enrollment_long', count(*), count(*) FILTER (enrollment > 0) FROM $int_enrollment_long
)
SELECT *, total_rows - positive_enrollment AS bad_rows FROM counts
