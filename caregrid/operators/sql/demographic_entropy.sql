WITH g AS (SELECT city, race, count(*) AS n FROM patients GROUP BY city, race),
h AS (SELECT city, -sum(n / t * log2(n / t)) AS h FROM (
        SELECT city, n, sum(n) OVER (PARTITION BY city) AS t FROM g) GROUP BY city)
SELECT g.city, g.race, g.n, floor(greatest(h.h, 0) * 1000 + 0.5) / 1000 AS entropy
FROM g JOIN h ON g.city IS NOT DISTINCT FROM h.city
