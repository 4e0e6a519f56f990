-- The tiers under three thresholds, on both bases.
WITH retiered AS (
    SELECT *, CASE WHEN ratio = 1 THEN 'Complete' WHEN ratio >= threshold_pct / 100 THEN 'Partial'
                   WHEN ratio > 0 THEN 'Severely Suppressed' ELSE 'No Data' END AS tier
    FROM (SELECT * RENAME (suppression_flag AS own_tier), unnest([25, 50, 75]) AS threshold_pct FROM $coverage_ratios)
)
SELECT basis, threshold_pct, subject, tier AS suppression_flag, count(*) AS n_schools,
       count(*) FILTER (tier <> own_tier) AS n_changed, sum(enrollment_in_universe)::BIGINT AS total_enrollment
FROM retiered
GROUP BY ALL
