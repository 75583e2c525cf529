WITH drugs AS (
  SELECT DISTINCT patient_id, recorded_date, lower(trim(agent, ' ')) AS agent
  FROM allergies WHERE lower(code_system) = 'rxnorm' AND trim(agent, ' ') != ''
)
SELECT DISTINCT m.patient_id, m.encounter_id, m.medication_code, m.medication, m.start_ts, d.agent
FROM medications m JOIN drugs d ON m.patient_id = d.patient_id
 AND contains(lower(m.medication), d.agent) AND d.recorded_date <= CAST(m.start_ts AT TIME ZONE 'UTC' AS DATE)
