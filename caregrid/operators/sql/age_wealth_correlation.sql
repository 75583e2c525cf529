WITH a AS (SELECT CAST(CAST(trunc((coalesce(death_date, DATE '2026-06-30') - birth_date) / 365.25) AS BIGINT) AS DOUBLE) AS age, CAST(income AS DOUBLE) AS income FROM patients
           WHERE birth_date IS NOT NULL AND income IS NOT NULL)
SELECT CASE WHEN count(*) >= 2 AND stddev_pop(age) > 0 AND stddev_pop(income) > 0 THEN corr(age, income) END
       AS age_wealth_correlation FROM a
