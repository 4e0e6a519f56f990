-- Once all results have arrived, the streamed mart is the batch mart.
SELECT * FROM $school_subject_proficiency
