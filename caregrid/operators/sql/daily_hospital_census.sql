-- Every stay is laid out over each of its days.
WITH stays AS (
  SELECT DISTINCT encounter_id, hospital_id, CAST(start_ts AT TIME ZONE 'UTC' AS DATE) AS first_day,
         CAST(end_ts AT TIME ZONE 'UTC' AS DATE) AS last_day
  FROM encounters WHERE lower(encounter_type) = 'inpatient' AND (end_ts IS NULL OR end_ts >= start_ts)
), days AS (
  SELECT *, CAST(unnest(generate_series(first_day, least(coalesce(last_day, DATE '2026-06-29'), DATE '2026-06-29'),
                                        INTERVAL 1 DAY)) AS DATE) AS day
  FROM stays
)
SELECT hospital_id, day, count(*) FILTER (day = first_day) AS admitted,
       count(*) FILTER (day = last_day) AS discharged,
       count(*) FILTER (last_day IS NULL OR day < last_day) AS overnight
FROM days GROUP BY ALL
