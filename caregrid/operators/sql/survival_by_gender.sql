WITH RECURSIVE a AS (
  SELECT gender, death_date,
         CAST(trunc((coalesce(death_date, DATE '2026-06-30') - birth_date) / 365.25) AS BIGINT) AS age
  FROM patients WHERE birth_date IS NOT NULL
),
cells AS (
  SELECT g.gender, CAST(b.bin AS INTEGER) AS age_bin,
         (SELECT count(*) FROM a WHERE a.gender = g.gender AND a.age >= b.bin) AS at_risk,
         (SELECT count(*) FROM a WHERE a.gender = g.gender AND a.death_date IS NOT NULL
            AND a.age > b.bin - 5 AND a.age <= b.bin) AS deaths
  FROM (VALUES ('M'), ('F')) g(gender), range(5, 90, 5) b(bin)
),
steps AS (
  SELECT *, floor((1 - deaths / greatest(at_risk, 1)) * 100 + 0.5) / 100 AS step FROM cells
),
surv(gender, age_bin, survival) AS (
  SELECT gender, age_bin, floor(1.0 * step * 1000 + 0.5) / 1000 FROM steps WHERE age_bin = 5
  UNION ALL
  SELECT s.gender, s.age_bin, floor(surv.survival * s.step * 1000 + 0.5) / 1000
  FROM surv JOIN steps s ON s.gender = surv.gender AND s.age_bin = surv.age_bin + 5
)
SELECT age_bin, max(survival) FILTER (WHERE gender = 'M') * 100 AS male_pct,
       max(survival) FILTER (WHERE gender = 'F') * 100 AS female_pct
FROM surv GROUP BY age_bin
