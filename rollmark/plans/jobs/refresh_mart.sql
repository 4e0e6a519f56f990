-- The mart rows that valid revisions in scope touch, in the old mart and in a full rebuild.
WITH touched AS (
    SELECT full_code AS school_code, if(indicator_subtype = 'ELA', 'ELA', 'Math') AS subject,
           count(DISTINCT revision_id) AS n_revisions
    FROM $valid_revisions
    WHERE (education_agency_type, report_subgroup) = ('School', 'All')
      AND indicator_subtype IN ('ELA', 'Mathematics') AND regexp_full_match(grade_level, '0[3-8]')
    GROUP BY ALL
)
SELECT school_code, subject, n_revisions, earlier.suppression_flag AS old_flag, later.suppression_flag AS new_flag,
       earlier.pct_proficient AS old_rate, later.pct_proficient AS new_rate
FROM touched
JOIN $school_subject_proficiency AS earlier USING (school_code, subject)
JOIN $revised_mart AS later USING (school_code, subject)
