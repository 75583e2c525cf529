WITH visits AS (
  SELECT patient_id, count(*) AS n, max(start_ts) AS latest, sum(total_fee) AS fees
  FROM (SELECT DISTINCT patient_id, encounter_id, start_ts, total_fee FROM encounters) GROUP BY patient_id
), active AS (
  SELECT patient_id, count(DISTINCT code) AS n FROM conditions WHERE resolved_date IS NULL GROUP BY patient_id
), ongoing AS (
  SELECT patient_id, count(DISTINCT medication_code) AS n FROM medications WHERE end_ts IS NULL GROUP BY patient_id
), procedure AS (
  SELECT patient_id, count(DISTINCT procedure_code) AS n FROM procedures GROUP BY patient_id
), allergy AS (
  SELECT patient_id, count(DISTINCT agent_code) AS n FROM allergies GROUP BY patient_id
)
SELECT p.patient_id, p.died, coalesce(v.n, 0) AS visits, v.latest AS latest_visit, coalesce(v.fees, 0) AS visit_fees,
       coalesce(c.n, 0) AS active_conditions, coalesce(m.n, 0) AS ongoing_medications,
       coalesce(r.n, 0) AS procedures, coalesce(a.n, 0) AS allergies
FROM (SELECT patient_id, count(death_date) > 0 AS died FROM patients GROUP BY patient_id) p
LEFT JOIN visits v USING (patient_id) LEFT JOIN active c USING (patient_id) LEFT JOIN ongoing m USING (patient_id)
LEFT JOIN procedure r USING (patient_id) LEFT JOIN allergy a USING (patient_id)
