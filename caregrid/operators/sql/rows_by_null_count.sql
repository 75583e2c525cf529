SELECT * FROM allergies
WHERE (recorded_date IS NULL)::INT + (stop_date IS NULL)::INT + (patient_id IS NULL)::INT + (encounter_id IS NULL)::INT
    + (agent_code IS NULL)::INT + (code_system IS NULL)::INT + (agent IS NULL)::INT + (agent_aim IS NULL)::INT
    + (agent_class IS NULL)::INT + (reaction_code IS NULL)::INT + (reaction IS NULL)::INT + (severity IS NULL)::INT
    + (symptom_code IS NULL)::INT + (symptom IS NULL)::INT + (symptom_severity IS NULL)::INT = 1
