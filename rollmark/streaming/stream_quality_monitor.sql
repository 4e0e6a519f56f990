-- Delivered revisions per UTC day of arrival and first broken rule.
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date,
       CASE WHEN coalesce(change_type, '') NOT IN ('upsert', 'delete') THEN 'bad_change_type'
            WHEN (full_code || education_agency_type || indicator_subtype || grade_level || report_subgroup) IS NULL
                THEN 'null_key'
            WHEN education_agency_type = 'School' AND length(full_code) <> 9 THEN 'bad_key_length'
            WHEN education_agency_type = 'School' AND school_code IS NULL THEN 'unknown_school'
            WHEN change_type = 'upsert' AND (least(advanced, proficient) < 0 OR greatest(advanced, proficient) > 100)
                THEN 'out_of_range'
            ELSE 'ok' END AS outcome,
       count(*) AS n_rows
FROM assessment_revisions LEFT JOIN (SELECT DISTINCT school_code FROM $stg_enrollment) ON school_code = full_code
GROUP BY ALL
