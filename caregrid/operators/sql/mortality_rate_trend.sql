WITH y AS (SELECT CAST(y AS INTEGER) AS year FROM range(2016, 2026) r(y))
SELECT y.year,
       floor((SELECT count(*) FROM patients WHERE year(death_date) = y.year)
             / greatest((SELECT count(*) FROM patients WHERE year(birth_date) <= y.year
                         AND (death_date IS NULL OR year(death_date) >= y.year)), 1) * 100 * 100 + 0.5) / 100 AS value
FROM y
