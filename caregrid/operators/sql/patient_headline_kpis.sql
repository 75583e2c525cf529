SELECT count(*) AS total_patients,
       CAST(trunc(count(*) FILTER (WHERE death_date IS NULL) / nullif(count(*), 0) * 100) AS BIGINT) AS active_patient_rate,
       CAST(trunc(count(*) FILTER (WHERE gender = 'M') / nullif(count(*) FILTER (WHERE gender = 'F'), 0) * 100) AS BIGINT) AS gender_balance_ratio,
       coalesce(floor(count(*) FILTER (WHERE marital_status = 'M') / nullif(count(*), 0) * 100 * 10 + 0.5) / 10, 0.0) AS married_rate,
       coalesce(floor(count(*) FILTER (WHERE doctorate IS NOT NULL AND doctorate <> 'No doctorate') / nullif(count(*), 0) * 100 * 10 + 0.5) / 10, 0.0) AS higher_education_rate
FROM patients
