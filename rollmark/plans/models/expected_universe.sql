-- Every served grade once per subject.
SELECT school_code, unnest(['ELA', 'Math']) AS subject, grade, enrollment FROM $int_enrollment_long
