WITH people AS (
  SELECT patient_id, min(county) AS county FROM patients GROUP BY patient_id
), cases AS (
  SELECT county, code, CAST(date_trunc('week', onset_date) AS DATE) AS week, count(DISTINCT patient_id) AS cases
  FROM conditions JOIN people USING (patient_id) GROUP BY ALL
), compared AS (
  SELECT a.county, a.code, a.week, a.cases, coalesce(sum(b.cases), 0) AS total,
         coalesce(sum(b.cases * b.cases), 0) AS squares
  FROM cases a LEFT JOIN cases b
    ON a.county = b.county AND a.code = b.code AND b.week < a.week AND b.week >= a.week - 56
  GROUP BY ALL
)
SELECT county, code, week, cases, total / 8 AS expected FROM compared
WHERE cases >= 3 AND 8 * cases > total AND 7 * (8 * cases - total) ** 2 > 32 * (8 * squares - total * total)
