-- Enrollment rows whose school code is not nine characters long.
SELECT school_code, length(school_code) AS key_length FROM $stg_enrollment WHERE key_length <> 9
