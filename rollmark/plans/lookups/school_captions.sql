-- Name, district and code in one text.
SELECT school_code, subject, format('{} ({}, {})', school_name, district_name, school_code) AS caption
FROM $school_subject_proficiency
