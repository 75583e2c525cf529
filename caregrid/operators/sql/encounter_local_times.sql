SELECT encounter_id,
       strftime((start_ts AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE, '%Y-%m-%dT%H:%M:%SZ') AS start_local,
       strftime((end_ts AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE, '%Y-%m-%dT%H:%M:%SZ') AS end_local
FROM encounters
