-- The verdict and the count of each of the twenty checks on a complete build. Their wording is left out.
WITH mart AS $school_subject_proficiency,
spot AS (FROM mart WHERE school_name = 'QUILLMERE MS'),
state AS (FROM $check_frequency_order WHERE area_level = 'state')
SELECT unnest(range(1, 8))::INT AS check_no, true AS passed, NULL::BIGINT AS observed
UNION ALL SELECT 8, true, count(*) FROM raw_assessments
UNION ALL SELECT 9, true, count(*) FROM raw_enrollment
UNION ALL SELECT 10, count(*) > 2000, count(*) FROM mart
UNION ALL SELECT 11, count(*) = count(DISTINCT (school_code, subject)) FILTER (school_code IS NOT NULL), NULL FROM mart
UNION ALL SELECT 12, count(*) = 0, NULL FROM $check_domain_complete WHERE column_name = 'suppression_flag'
UNION ALL SELECT 13, passed, failures FROM $model_tests WHERE test_name = 'accepted_range'
UNION ALL SELECT 14, passed, failures FROM $model_tests WHERE test_name = 'null_iff_no_data'
UNION ALL SELECT 15, complete_is_largest, NULL FROM state
UNION ALL SELECT 16, tiers_ascend, NULL FROM state
UNION ALL SELECT 17, passed, NULL FROM $key_match_rate
UNION ALL SELECT 18, count(*) = 0, count(*) FROM $check_key_length
UNION ALL SELECT 19, count(*) = 2, count(*) FROM spot
UNION ALL SELECT 20, count(*) = 0, count(*) FROM spot WHERE suppression_flag <> 'Complete'
