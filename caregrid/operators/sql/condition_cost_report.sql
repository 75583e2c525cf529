WITH every AS (
  SELECT 'v' AS kind, patient_id, diagnosis_code AS code, diagnosis AS name, total_fee AS amount FROM encounters
  UNION ALL SELECT 'm', patient_id, condition_code, condition_treated, net_cost FROM medications
  UNION ALL SELECT 'p', patient_id, diagnosis_code, diagnosis, cost FROM procedures
), coded AS (
  SELECT * REPLACE (try_cast(code AS BIGINT) AS code) FROM every
  WHERE regexp_full_match(code, '[+-]?[0-9]+') AND try_cast(code AS BIGINT) IS NOT NULL
)
SELECT code AS condition_code, min(name) AS name, count(DISTINCT patient_id) AS patients,
       count_if(kind = 'v') AS visits, count_if(kind = 'm') AS prescriptions, count_if(kind = 'p') AS procedures,
       coalesce(sum(amount) FILTER (kind = 'v'), 0) AS visit_fees,
       coalesce(sum(amount) FILTER (kind = 'm'), 0) AS medication_cost,
       coalesce(sum(amount) FILTER (kind = 'p'), 0) AS procedure_cost
FROM coded GROUP BY code
