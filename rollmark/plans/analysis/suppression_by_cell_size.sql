-- Cells, and the withheld among them, per subject, grade and size.
SELECT subject, grade,
       CASE WHEN enrollment >= 100 THEN 100 WHEN enrollment >= 50 THEN 50
           ELSE least(enrollment, 20) END::INT AS size_from,
       count(*) AS n_cells, count(*) FILTER (is_structurally_suppressed) AS n_structural,
       count(*) FILTER (is_explicitly_suppressed) AS n_explicit,
       round(100 * count(*) FILTER (is_suppressed) / count(*) + 1e-9, 1) AS pct_suppressed
FROM $int_school_subject_grade
GROUP BY ALL
