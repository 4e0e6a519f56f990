-- The buckets of school size, each from its first size up to but excluding its end.
SELECT *
FROM (VALUES ('1) <50', 0, 50), ('2) 50-149', 50, 150), ('3) 150-299', 150, 300), ('4) 300-599', 300, 600),
             ('5) 600+', 600, 9223372036854775807)) AS buckets(size_bucket, first_size, end_size)
