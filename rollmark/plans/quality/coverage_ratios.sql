-- Each mart row twice: with its coverage measured by grades, and by students.
SELECT *, unnest(['grades', 'enrollment']) AS basis,
       unnest([grades_with_data / grades_in_universe,
              coalesce(enrollment_with_data, 0) / enrollment_in_universe]) AS ratio
FROM $school_subject_proficiency
