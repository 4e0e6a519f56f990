-- Schools by last year's tier and this year's.
SELECT subject, prior_flag, count(*) FILTER (current_flag = 'Complete') AS complete,
       count(*) FILTER (current_flag = 'Partial') AS partial,
       count(*) FILTER (current_flag = 'Severely Suppressed') AS severely,
       count(*) FILTER (current_flag = 'No Data') AS no_data, count(*) FILTER (status = 'gone') AS gone
FROM $year_over_year
GROUP BY ALL
