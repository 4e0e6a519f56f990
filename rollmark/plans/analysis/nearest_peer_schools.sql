-- The three closest in size among all other Complete schools of a school's district, by brute force.
WITH schools AS (FROM $school_subject_proficiency WHERE suppression_flag = 'Complete')
SELECT own.school_code, subject,
       (row_number() OVER (PARTITION BY own.school_code, subject
                           ORDER BY abs(own.enrollment_in_universe - peer.enrollment_in_universe), peer.school_code)
       )::INT AS peer_no,
       peer.school_code AS peer_code, abs(own.enrollment_in_universe - peer.enrollment_in_universe) AS size_gap,
       own.pct_proficient, peer.pct_proficient AS peer_pct_proficient
FROM schools AS own JOIN schools AS peer USING (district_name, subject)
WHERE own.school_code <> peer.school_code
QUALIFY peer_no <= 3
