-- The largest number is first reached at the start of some prescription.
WITH running AS (
  SELECT DISTINCT patient_id, medication_code, start_ts, end_ts FROM medications
  WHERE end_ts IS NULL OR end_ts > start_ts
), at_starts AS (
  SELECT a.patient_id, a.start_ts, count(DISTINCT b.medication_code) AS n
  FROM (SELECT DISTINCT patient_id, start_ts FROM running) a
  JOIN running b ON a.patient_id = b.patient_id AND b.start_ts <= a.start_ts
                AND (b.end_ts IS NULL OR b.end_ts > a.start_ts)
  GROUP BY ALL
)
SELECT patient_id, max(n) AS most_at_once, arg_min(start_ts, (-n, start_ts)) AS reached_at
FROM at_starts GROUP BY patient_id
