-- Mart rows whose coverage contradicts their tier.
WITH rules AS (
    SELECT *, unnest(['grades', 'enrollment']) AS basis
    FROM (SELECT unnest(['Complete', 'Partial', 'Severely Suppressed', 'No Data']) AS suppression_flag)
)
SELECT suppression_flag, basis, count(ratio) AS n_rows,
       count(*) FILTER (NOT CASE suppression_flag WHEN 'Complete' THEN ratio = 1
                                                  WHEN 'Partial' THEN ratio >= 0.5 AND ratio < 1
                                                  WHEN 'Severely Suppressed' THEN ratio < 0.5
                                                  ELSE ratio = 0 END) AS violations
FROM rules LEFT JOIN $coverage_ratios USING (suppression_flag, basis)
GROUP BY suppression_flag, basis
