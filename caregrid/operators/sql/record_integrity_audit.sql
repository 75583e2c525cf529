SELECT 'patients' AS table_name, 'ends_before_start' AS problem, count_if(death_date < birth_date) AS n FROM patients
UNION ALL SELECT 'encounters' AS table_name, 'ends_before_start' AS problem, count_if(end_ts < start_ts) AS n FROM encounters
UNION ALL SELECT 'encounters', 'unknown_patient', count_if(patient_id NOT IN (SELECT patient_id FROM patients)) FROM encounters
UNION ALL SELECT 'conditions' AS table_name, 'ends_before_start' AS problem, count_if(resolved_date < onset_date) AS n FROM conditions
UNION ALL SELECT 'conditions', 'unknown_patient', count_if(patient_id NOT IN (SELECT patient_id FROM patients)) FROM conditions
UNION ALL SELECT 'conditions', 'unknown_visit', count_if(encounter_id NOT IN (SELECT encounter_id FROM encounters)) FROM conditions
UNION ALL SELECT 'conditions', 'other_patient', count(*) FROM conditions r
WHERE EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = r.encounter_id AND e.patient_id != r.patient_id)
UNION ALL SELECT 'medications' AS table_name, 'ends_before_start' AS problem, count_if(end_ts < start_ts) AS n FROM medications
UNION ALL SELECT 'medications', 'unknown_patient', count_if(patient_id NOT IN (SELECT patient_id FROM patients)) FROM medications
UNION ALL SELECT 'medications', 'unknown_visit', count_if(encounter_id NOT IN (SELECT encounter_id FROM encounters)) FROM medications
UNION ALL SELECT 'medications', 'other_patient', count(*) FROM medications r
WHERE EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = r.encounter_id AND e.patient_id != r.patient_id)
UNION ALL SELECT 'procedures' AS table_name, 'ends_before_start' AS problem, count_if(end_ts < start_ts) AS n FROM procedures
UNION ALL SELECT 'procedures', 'unknown_patient', count_if(patient_id NOT IN (SELECT patient_id FROM patients)) FROM procedures
UNION ALL SELECT 'procedures', 'unknown_visit', count_if(encounter_id NOT IN (SELECT encounter_id FROM encounters)) FROM procedures
UNION ALL SELECT 'procedures', 'other_patient', count(*) FROM procedures r
WHERE EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = r.encounter_id AND e.patient_id != r.patient_id)
UNION ALL SELECT 'allergies' AS table_name, 'ends_before_start' AS problem, count_if(stop_date < recorded_date) AS n FROM allergies
UNION ALL SELECT 'allergies', 'unknown_patient', count_if(patient_id NOT IN (SELECT patient_id FROM patients)) FROM allergies
UNION ALL SELECT 'allergies', 'unknown_visit', count_if(encounter_id NOT IN (SELECT encounter_id FROM encounters)) FROM allergies
UNION ALL SELECT 'allergies', 'other_patient', count(*) FROM allergies r
WHERE EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = r.encounter_id AND e.patient_id != r.patient_id)
