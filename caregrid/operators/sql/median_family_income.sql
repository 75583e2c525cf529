SELECT CAST(quantile_disc(income, 0.5) AS BIGINT) AS median_family_income
FROM patients WHERE death_date IS NULL AND income IS NOT NULL
