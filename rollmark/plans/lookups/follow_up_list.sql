-- The mart rows that are not Complete, worst first.
SELECT mart.school_code, mart.subject, suppression_flag, students_withheld
FROM $school_subject_proficiency AS mart
JOIN $withheld_students AS own ON own.school_code IS NOT DISTINCT FROM mart.school_code AND own.subject = mart.subject
WHERE suppression_flag <> 'Complete'
ORDER BY list_position(['No Data', 'Severely Suppressed', 'Partial'], suppression_flag), students_withheld DESC,
         mart.school_code, mart.subject
