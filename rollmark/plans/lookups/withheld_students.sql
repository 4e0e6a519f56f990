-- The students of each school and subject in the grades for which no result has a rate.
SELECT school_code, subject, sum(if(rated.grade IS NULL, students, 0))::BIGINT AS students_withheld
FROM (SELECT *, unnest(['ELA', 'Math']) AS subject FROM $classes)
LEFT JOIN (SELECT DISTINCT school_code, subject, grade FROM $relevant_assessments WHERE pct_proficient IS NOT NULL)
    AS rated USING (school_code, subject, grade)
GROUP BY ALL
