-- The mart with its two coverage ratios.
SELECT *, grades_with_data / grades_in_universe AS grades_coverage,
       coalesce(enrollment_with_data / enrollment_in_universe, 0) AS enrollment_coverage
FROM $school_subject_proficiency
