WITH g AS (SELECT city, race, count(*) AS n FROM patients GROUP BY city, race),
h AS (SELECT city, -sum(n / t * log2(n / t)) AS h FROM (
        SELECT city, n, sum(n) OVER (PARTITION BY city) AS t FROM g) GROUP BY city),
b AS (SELECT city, count(*) AS patients, count(death_date) AS deaths,
             CAST(trunc(avg(income) FILTER (WHERE death_date IS NULL)) AS BIGINT) AS mean_income
      FROM patients GROUP BY city)
SELECT b.city, b.patients, b.deaths, floor(b.deaths / b.patients * 100 * 100 + 0.5) / 100 AS mortality_rate,
       b.mean_income, floor(greatest(h.h, 0) * 1000 + 0.5) / 1000 AS entropy
FROM b JOIN h ON b.city IS NOT DISTINCT FROM h.city
