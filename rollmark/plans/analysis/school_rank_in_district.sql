-- Each Complete school's rank in its district, and the district's median.
SELECT school_code, subject, district_name, pct_proficient,
       rank() OVER (district ORDER BY round(pct_proficient, 9) DESC) AS district_rank,
       count(*) OVER district AS n_ranked, median(pct_proficient) OVER district AS district_median
FROM $school_subject_proficiency
WHERE suppression_flag = 'Complete' AND district_name IS NOT NULL
WINDOW district AS (PARTITION BY district_name, subject)
