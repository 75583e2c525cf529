WITH stays AS (
  SELECT encounter_id, any_value(patient_id) AS patient_id, any_value(hospital_id) AS hospital_id,
         any_value(start_ts) AS start_ts, any_value(end_ts) AS end_ts
  FROM encounters WHERE lower(encounter_type) = 'inpatient' GROUP BY encounter_id
), followed AS (
  SELECT hospital_id, EXISTS (
    SELECT 1 FROM stays b WHERE b.patient_id = a.patient_id AND b.encounter_id != a.encounter_id
      AND b.start_ts BETWEEN a.end_ts AND a.end_ts + INTERVAL 720 HOUR) AS again
  FROM stays a WHERE end_ts IS NOT NULL
)
SELECT hospital_id, count(*) AS stays, count_if(again) AS readmitted, 100.0 * count_if(again) / count(*) AS rate
FROM followed GROUP BY hospital_id
