-- Each enrollment row with the number of revisions of its code.
SELECT school_code, (SELECT count(*) FROM assessment_revisions WHERE full_code = school_code) AS n_revisions
FROM $stg_enrollment
