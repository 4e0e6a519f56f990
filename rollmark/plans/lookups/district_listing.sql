-- The mart by district and school name.
SELECT * FROM $school_subject_proficiency ORDER BY district_name, school_name, school_code, subject
