-- Served grades with more students than the mean.
SELECT *, enrollment - avg(enrollment) OVER () AS surplus FROM $int_enrollment_long QUALIFY surplus > 0
