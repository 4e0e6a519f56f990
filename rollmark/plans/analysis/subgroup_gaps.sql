-- Weighted means over all pairs of a reported cell and a scored subgroup result of its key.
WITH means AS (
    SELECT cell.district_name, subject, subgroup, count(*) AS n_pairs,
           weighted_avg(part.pct_proficient, enrollment) AS subgroup_rate,
           weighted_avg(cell.pct_proficient, enrollment) AS all_rate
    FROM $int_school_subject_grade AS cell JOIN $subject_results AS part USING (school_code, subject, grade)
    WHERE NOT is_suppressed AND cell.district_name IS NOT NULL
      AND agency_type = 'School' AND subgroup <> 'All' AND part.pct_proficient IS NOT NULL
    GROUP BY ALL
)
SELECT *, round(subgroup_rate - all_rate + sign(subgroup_rate - all_rate) * 1e-9, 2) + 0 AS gap_pp FROM means
