WITH t AS (SELECT min(patient_id) AS id FROM patients)
SELECT 'patients' AS table_name, (CAST(birth_date AS TIMESTAMP) AT TIME ZONE 'UTC') AS event_at, CAST(NULL AS BIGINT) AS code,
       CAST(NULL AS VARCHAR) AS description FROM patients, t WHERE patient_id = t.id
UNION ALL SELECT 'encounters', start_ts, reason_code, reason FROM encounters, t WHERE patient_id = t.id
UNION ALL SELECT 'conditions', (CAST(onset_date AS TIMESTAMP) AT TIME ZONE 'UTC'), code, description FROM conditions, t WHERE patient_id = t.id
UNION ALL SELECT 'medications', start_ts, medication_code, medication FROM medications, t WHERE patient_id = t.id
UNION ALL SELECT 'procedures', start_ts, procedure_code, description FROM procedures, t WHERE patient_id = t.id
UNION ALL SELECT 'allergies', (CAST(recorded_date AS TIMESTAMP) AT TIME ZONE 'UTC'), agent_code, agent FROM allergies, t WHERE patient_id = t.id
