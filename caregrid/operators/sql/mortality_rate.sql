SELECT count(death_date) / nullif(count(*), 0) * 100.0 AS mortality_rate FROM patients
