-- Every served grade once per subgroup.
SELECT *, unnest(['Economically Disadvantaged', 'IEP', 'ELL', 'Female', 'Male', 'Gifted', 'Migrant']) AS subgroup
FROM $int_enrollment_long
