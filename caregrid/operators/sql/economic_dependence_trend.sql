WITH y AS (SELECT CAST(y AS INTEGER) AS year FROM range(2016, 2026) r(y)),
c AS (SELECT y.year, CAST(trunc((make_date(y.year, 12, 31) - p.birth_date) / 365.25) AS BIGINT) AS age
      FROM y JOIN patients p ON year(p.birth_date) <= y.year AND (p.death_date IS NULL OR year(p.death_date) > y.year)),
v AS (SELECT year, CAST(trunc(count(*) FILTER (WHERE age < 20 OR age > 64) / greatest(count(*) FILTER (WHERE age BETWEEN 20 AND 64), 1) * 100) AS BIGINT) AS value
      FROM c GROUP BY year)
SELECT y.year, coalesce(v.value, 0) AS value FROM y LEFT JOIN v USING (year)
