WITH a AS (SELECT CAST(trunc((coalesce(death_date, DATE '2026-06-30') - birth_date) / 365.25) AS BIGINT) AS age FROM patients WHERE birth_date IS NOT NULL)
SELECT CAST(trunc(count(*) FILTER (WHERE age < 20 OR age > 64) / greatest(count(*) FILTER (WHERE age BETWEEN 20 AND 64), 1) * 100) AS BIGINT)
       AS economic_dependence_ratio FROM a
