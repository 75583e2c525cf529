WITH taken AS (
  SELECT patient_id, medication_code, CAST(min(start_ts) AT TIME ZONE 'UTC' AS DATE) AS taken
  FROM medications GROUP BY ALL
), began AS (
  SELECT patient_id, code AS condition_code, min(onset_date) AS began FROM conditions GROUP BY ALL
), counts AS (
  SELECT medication_code, condition_code, count(*) FILTER (began - taken BETWEEN 1 AND 365) AS after,
         count(*) FILTER (taken - began BETWEEN 1 AND 365) AS before
  FROM taken JOIN began USING (patient_id) GROUP BY ALL
)
SELECT *, CASE WHEN before > 0 THEN after / before END AS ratio FROM counts WHERE after > 0 OR before > 0
