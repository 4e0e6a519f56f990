-- Each district's rate with its unknown cells at 0, left out, and at 100.
SELECT left(school_code, 6) AS district_code, subject, sum(enrollment)::BIGINT AS enrollment_total,
       sum(if(rate IS NULL, enrollment, 0))::BIGINT AS enrollment_unknown,
       weighted_avg(coalesce(rate, 0), enrollment) AS lower_pp, weighted_avg(rate, enrollment) AS observed_pp,
       weighted_avg(coalesce(rate, 100), enrollment) AS upper_pp
FROM $credible_cells
GROUP BY ALL
