SELECT CAST(0 AS INTEGER) AS position, 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(1 AS INTEGER) AS position, 'birth_date' AS column_name, count(*) FILTER (WHERE birth_date IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(2 AS INTEGER) AS position, 'death_date' AS column_name, count(*) FILTER (WHERE death_date IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(3 AS INTEGER) AS position, 'ssn' AS column_name, count(*) FILTER (WHERE ssn IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(4 AS INTEGER) AS position, 'driver_license' AS column_name, count(*) FILTER (WHERE driver_license IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(5 AS INTEGER) AS position, 'passport' AS column_name, count(*) FILTER (WHERE passport IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(6 AS INTEGER) AS position, 'salutation' AS column_name, count(*) FILTER (WHERE salutation IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(7 AS INTEGER) AS position, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(8 AS INTEGER) AS position, 'middle_name' AS column_name, count(*) FILTER (WHERE middle_name IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(9 AS INTEGER) AS position, 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(10 AS INTEGER) AS position, 'doctorate' AS column_name, count(*) FILTER (WHERE doctorate IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(11 AS INTEGER) AS position, 'maiden_name' AS column_name, count(*) FILTER (WHERE maiden_name IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(12 AS INTEGER) AS position, 'marital_status' AS column_name, count(*) FILTER (WHERE marital_status IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(13 AS INTEGER) AS position, 'race' AS column_name, count(*) FILTER (WHERE race IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(14 AS INTEGER) AS position, 'ethnicity' AS column_name, count(*) FILTER (WHERE ethnicity IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(15 AS INTEGER) AS position, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(16 AS INTEGER) AS position, 'birthplace' AS column_name, count(*) FILTER (WHERE birthplace IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(17 AS INTEGER) AS position, 'address' AS column_name, count(*) FILTER (WHERE address IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(18 AS INTEGER) AS position, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(19 AS INTEGER) AS position, 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(20 AS INTEGER) AS position, 'county' AS column_name, count(*) FILTER (WHERE county IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(21 AS INTEGER) AS position, 'fips_code' AS column_name, count(*) FILTER (WHERE fips_code IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(22 AS INTEGER) AS position, 'postal_code' AS column_name, count(*) FILTER (WHERE postal_code IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(23 AS INTEGER) AS position, 'latitude' AS column_name, count(*) FILTER (WHERE latitude IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(24 AS INTEGER) AS position, 'longitude' AS column_name, count(*) FILTER (WHERE longitude IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(25 AS INTEGER) AS position, 'lifetime_expenses' AS column_name, count(*) FILTER (WHERE lifetime_expenses IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(26 AS INTEGER) AS position, 'lifetime_coverage' AS column_name, count(*) FILTER (WHERE lifetime_coverage IS NULL) AS nulls FROM patients
UNION ALL SELECT CAST(27 AS INTEGER) AS position, 'income' AS column_name, count(*) FILTER (WHERE income IS NULL) AS nulls FROM patients
