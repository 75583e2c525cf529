WITH people AS (
  SELECT patient_id, min(death_date) AS death FROM patients GROUP BY patient_id
), times AS (
  SELECT code, coalesce(any_value(death) <= DATE '2026-06-30', false) AS died,
         least(coalesce(any_value(death), DATE '2026-06-30'), DATE '2026-06-30') - min(onset_date) AS days
  FROM conditions JOIN people USING (patient_id) GROUP BY code, patient_id
), kept AS (
  SELECT * FROM times WHERE days >= 0
), points AS (
  SELECT DISTINCT code, 0 AS days FROM kept UNION SELECT code, days FROM kept WHERE died
), counts AS (
  SELECT p.code, p.days, count(*) AS at_risk, count(*) FILTER (k.died AND k.days = p.days) AS deaths
  FROM points p JOIN kept k ON p.code = k.code AND k.days >= p.days GROUP BY ALL
)
SELECT code, CAST(days AS INTEGER) AS days, at_risk, deaths,
       product(1 - deaths / at_risk) OVER (PARTITION BY code ORDER BY days) AS survival
FROM counts
