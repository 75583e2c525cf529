SELECT recorded_date, patient_id, encounter_id, agent_code, code_system, agent, agent_aim, agent_class,
       CASE WHEN regexp_full_match(reaction_code, '[+-]?[0-9]+') THEN TRY_CAST(reaction_code AS BIGINT) END AS reaction_code, reaction, CASE WHEN severity IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(severity, ' '), lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') END AS severity,
       CASE WHEN regexp_full_match(symptom_code, '[+-]?[0-9]+') THEN TRY_CAST(symptom_code AS BIGINT) END AS symptom_code, symptom, CASE WHEN symptom_severity IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(symptom_severity, ' '), lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') END AS symptom_severity
FROM allergies
