WITH y AS (SELECT CAST(y AS INTEGER) AS year FROM range(2016, 2026) r(y)),
c AS (SELECT y.year, p.race FROM y JOIN patients p
      ON year(p.birth_date) <= y.year AND (p.death_date IS NULL OR year(p.death_date) > y.year)),
g AS (SELECT year, race, count(*) AS k FROM c GROUP BY year, race),
v AS (SELECT year, CAST(trunc((1 - sum(power(k / t, 2))) * 100) AS BIGINT) AS value
      FROM (SELECT year, k, sum(k) OVER (PARTITION BY year) AS t FROM g) GROUP BY year)
SELECT y.year, coalesce(v.value, 0) AS value FROM y LEFT JOIN v USING (year)
