-- Mart rows per tier, from best coverage to worst.
WITH mart AS (SELECT *, count(*) OVER () AS in_mart FROM $school_subject_proficiency)
SELECT suppression_flag, count(*) AS n_rows, round(100 * count(*) / max(in_mart) + 1e-9, 1) AS pct_of_total
FROM mart
GROUP BY suppression_flag
ORDER BY list_position(['Complete', 'Partial', 'Severely Suppressed', 'No Data'], suppression_flag)
