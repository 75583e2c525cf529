WITH a AS (SELECT CAST(trunc((coalesce(death_date, DATE '2026-06-30') - birth_date) / 365.25) AS BIGINT) AS age, income FROM patients WHERE birth_date IS NOT NULL),
b AS (SELECT CASE WHEN age <= 5 THEN 0 ELSE CAST(ceil(age / 5) AS BIGINT) - 1 END AS band, income,
             CASE WHEN age <> 0 THEN ceil(income / age) END AS v
      FROM a WHERE age BETWEEN 0 AND 85),
agg AS (SELECT band, CAST(trunc(avg(income)) AS BIGINT) AS ai, CAST(trunc(avg(v)) AS BIGINT) AS av FROM b GROUP BY band)
SELECT CASE WHEN g.band = 0 THEN '0-5' ELSE CAST(g.band * 5 + 1 AS BIGINT) || '-' || CAST(g.band * 5 + 5 AS BIGINT) END AS age_band,
       coalesce(ai, 0) AS avg_income, coalesce(av, 0) AS avg_velocity
FROM range(17) g(band) LEFT JOIN agg USING (band)
