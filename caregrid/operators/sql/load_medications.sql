SELECT start_ts, end_ts, patient_id, encounter_id, medication_code, medication, unit_cost, coverage, quantity,
       net_cost, CASE WHEN regexp_full_match(condition_code, '[+-]?[0-9]+') THEN TRY_CAST(condition_code AS BIGINT) END AS condition_code, condition_treated
FROM medications
