-- What each cell adds to its school's rate.
SELECT school_code, subject, grade, enrollment, pct_proficient, pct_proficient * enrollment AS pct_x_enroll,
       pct_x_enroll / sum(enrollment) FILTER (NOT is_suppressed)
           OVER (PARTITION BY school_code, subject) AS contribution_pp
FROM $int_school_subject_grade
