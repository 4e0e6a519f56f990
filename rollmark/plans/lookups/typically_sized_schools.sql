-- The ten Complete ELA schools nearest to their mean size.
WITH schools AS (
    SELECT school_code, school_name, enrollment_in_universe,
           abs(enrollment_in_universe - avg(enrollment_in_universe) OVER ()) AS gap
    FROM $school_subject_proficiency
    WHERE suppression_flag = 'Complete' AND subject = 'ELA'
)
SELECT *, (row_number() OVER (ORDER BY gap, school_code))::INT AS place FROM schools QUALIFY place <= 10
