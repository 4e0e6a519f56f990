-- The row count of every layer.
UNPIVOT (
    SELECT (SELECT count(*) FROM raw_assessments) AS raw_assessments,
           (SELECT count(*) FROM raw_enrollment) AS raw_enrollment,
           (SELECT count(*) FROM $stg_assessments) AS stg_assessments,
           (SELECT count(*) FROM $stg_enrollment) AS stg_enrollment,
           (SELECT count(*) FROM $int_enrollment_long) AS int_enrollment_long,
           (SELECT count(*) FROM $int_school_subject_grade) AS int_school_subject_grade,
           (SELECT count(*) FROM $school_subject_proficiency) AS school_subject_proficiency
) ON COLUMNS(*) INTO NAME layer VALUE n
