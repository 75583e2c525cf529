SELECT CAST(trunc(avg(income)) AS BIGINT) AS mean_family_income FROM patients
WHERE death_date IS NULL AND income IS NOT NULL
