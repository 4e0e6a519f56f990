-- Each expected row with each of its results, or with none.
SELECT school_code, subject, grade, enrollment, school_name, district_name, pct_proficient,
       is_explicitly_suppressed IS TRUE AS is_explicitly_suppressed,
       published.is_explicitly_suppressed IS NULL AS is_structurally_suppressed,
       pct_proficient IS NULL AS is_suppressed
FROM $expected_universe
LEFT JOIN $relevant_assessments AS published USING (school_code, subject, grade)
