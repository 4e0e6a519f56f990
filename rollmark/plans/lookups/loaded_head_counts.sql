-- The enrollment sheet as it was loaded.
SELECT * FROM raw_enrollment
