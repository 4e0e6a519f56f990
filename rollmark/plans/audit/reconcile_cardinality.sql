-- Whether each step multiplies its rows by its known factor.
WITH layers AS $layer_row_counts,
steps(step_name, factor, input, output) AS (
    VALUES ('staging', 1, 'raw_assessments', 'stg_assessments'),
           ('subject_expansion', 2, 'int_enrollment_long', 'int_school_subject_grade')
)
SELECT step_name, factor::BIGINT AS factor, i.n AS before_n, o.n AS after_n, o.n = factor * i.n AS passed
FROM steps JOIN layers AS i ON i.layer = input JOIN layers AS o ON o.layer = output
