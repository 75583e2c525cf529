WITH x AS (SELECT CAST(income AS DOUBLE) AS x FROM patients WHERE income IS NOT NULL),
s AS (SELECT count(*) AS n, sum(x) AS s FROM x),
r AS (SELECT x, dense_rank() OVER (ORDER BY x) AS d FROM x),
pair AS (SELECT sum(abs(a.x - b.x)) AS t FROM x a, x b)
SELECT CASE WHEN s.n > 0 AND s.s <> 0 THEN 2 * (SELECT sum(x * d) FROM r) / (s.n * s.s) - (s.n + 1) / s.n END AS gini_dense_rank,
       CASE WHEN s.n > 0 AND s.s <> 0 THEN pair.t / (2 * s.n * s.s) END AS gini
FROM s, pair
