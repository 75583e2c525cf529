SELECT patient_id, birth_date, death_date, ssn, driver_license, coalesce(passport, 'N/A') AS passport,
       CASE WHEN gender = 'M' THEN 'Mr.' ELSE 'Ms.' END AS salutation,
       regexp_replace(first_name, '[0-9]+$', '') AS first_name,
       coalesce(regexp_replace(middle_name, '[0-9]+$', ''), 'N/A') AS middle_name,
       regexp_replace(last_name, '[0-9]+$', '') AS last_name,
       coalesce(doctorate, 'No doctorate') AS doctorate, coalesce(marital_status, 'Unknown') AS marital_status,
       race, ethnicity, gender, birthplace, address, city, state, county,
       CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END AS postal_code,
       latitude, longitude, income
FROM patients
