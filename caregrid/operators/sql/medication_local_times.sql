SELECT encounter_id, medication_code,
       strftime((start_ts AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE, '%Y-%m-%dT%H:%M:%S') AS start_local,
       strftime((end_ts AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE, '%Y-%m-%dT%H:%M:%S') AS end_local
FROM medications
