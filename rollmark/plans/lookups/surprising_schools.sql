-- Schools of 300 or more students that are not Complete or have an extreme rate.
SELECT *
FROM $school_subject_proficiency
WHERE enrollment_in_universe >= 300
    AND NOT (suppression_flag = 'Complete' AND pct_proficient > 0 AND pct_proficient < 100)
