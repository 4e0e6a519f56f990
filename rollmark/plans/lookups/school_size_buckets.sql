-- Each school's students and size bucket.
SELECT school_code, students, size_bucket
FROM (SELECT school_code, sum(students)::BIGINT AS students FROM $classes GROUP BY ALL)
JOIN $size_buckets ON students >= first_size AND students < end_size
