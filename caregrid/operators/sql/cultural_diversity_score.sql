WITH g AS (SELECT race, count(*) AS k FROM patients GROUP BY race),
n AS (SELECT sum(k) AS n FROM g)
SELECT CASE WHEN n.n > 0 THEN CAST(trunc((1 - sum(power(g.k / n.n, 2))) * 100) AS BIGINT) END AS cultural_diversity_score
FROM g, n GROUP BY n.n
