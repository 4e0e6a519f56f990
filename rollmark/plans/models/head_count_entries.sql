-- One row per staged enrollment row and grade, whatever its count.
SELECT school_code,
       unnest(['03', '04', '05', '06', '07', '08']) AS grade,
       unnest([grade_03, grade_04, grade_05, grade_06, grade_07, grade_08]) AS enrollment
FROM $stg_enrollment
