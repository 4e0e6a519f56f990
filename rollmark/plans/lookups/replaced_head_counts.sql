-- Nothing of last year's head counts survives their replacement.
SELECT * FROM raw_enrollment
