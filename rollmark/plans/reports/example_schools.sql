-- The three highest, most typical and lowest Complete ELA schools with more than 100 students.
WITH ela AS (
    SELECT *, pct_proficient AS rate, median(pct_proficient) OVER () AS middle
    FROM $school_subject_proficiency
    WHERE subject = 'ELA'
), scored AS (
    SELECT *, unnest(['TOP', 'MEDIAN', 'BOTTOM']) AS place, unnest([-rate, abs(rate - middle), rate]) AS score
    FROM ela
    WHERE suppression_flag = 'Complete' AND enrollment_in_universe > 100
)
SELECT place AS position, (row_number()
    OVER (PARTITION BY place ORDER BY round(score, 9), school_code))::INT AS pick_no,
       school_code, school_name, district_name, round(rate + sign(rate) * 1e-9, 1) AS pct_prof,
       enrollment_in_universe AS enrollment
FROM scored
QUALIFY pick_no <= 3
ORDER BY place DESC, pick_no
