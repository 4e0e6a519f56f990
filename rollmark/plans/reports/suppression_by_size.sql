-- ELA schools per size bucket and tier.
SELECT size_bucket, count(*) AS n_schools,
       count(*) FILTER (suppression_flag = 'Complete') AS complete,
       count(*) FILTER (suppression_flag = 'Partial') AS partial,
       count(*) FILTER (suppression_flag = 'Severely Suppressed') AS severely,
       count(*) FILTER (suppression_flag = 'No Data') AS no_data,
       round(100 * (n_schools - complete) / n_schools + 1e-9, 1) AS pct_not_complete
FROM $school_subject_proficiency
JOIN $size_buckets ON enrollment_in_universe >= first_size AND enrollment_in_universe < end_size
WHERE subject = 'ELA'
GROUP BY size_bucket
ORDER BY size_bucket
