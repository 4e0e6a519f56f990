-- Each usable site code with its integer text.
SELECT site_code, count(*) AS n_rows, round_even(site_code, 0)::BIGINT::VARCHAR AS site_text,
       site_code <> trunc(site_code) AS was_rounded
FROM raw_enrollment
WHERE abs(round_even(site_code, 0)) <= 2e9
GROUP BY site_code
