SELECT coalesce(floor(avg((DATE '2026-06-30' - birth_date) / 365.25) * 10 + 0.5) / 10, 0.0) AS avg_patient_age
FROM patients WHERE death_date IS NULL AND birth_date IS NOT NULL
