SELECT start_ts, end_ts, patient_id, encounter_id, procedure_code, description, cost,
       CASE WHEN regexp_full_match(diagnosis_code, '[+-]?[0-9]+') THEN TRY_CAST(diagnosis_code AS BIGINT) END AS diagnosis_code, diagnosis,
       strftime((start_ts AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE, '%Y-%m-%dT%H:%M:%SZ') AS start_local,
       strftime((end_ts AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE, '%Y-%m-%dT%H:%M:%SZ') AS end_local
FROM procedures
