-- Distinct revisions per UTC day of issue and district.
SELECT make_timestamp(epoch_us(issued_at))::DATE AS issue_date, district_name, count(*) AS n_revisions,
       count(*) FILTER (change_type = 'upsert') AS n_upserts, count(*) FILTER (change_type = 'delete') AS n_deletes,
       count(*) FILTER (epoch_us(received_at) - epoch_us(issued_at) > 24 * 3600e6) AS n_late
FROM (SELECT DISTINCT ON (revision_id) * FROM assessment_revisions)
GROUP BY ALL
