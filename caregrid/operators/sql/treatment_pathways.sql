WITH firsts AS (
  SELECT CASE WHEN regexp_full_match(condition_code, '[+-]?[0-9]+') THEN TRY_CAST(condition_code AS BIGINT) END
           AS condition_code, patient_id, medication_code, min(start_ts) AS start_ts
  FROM medications GROUP BY ALL
), pathways AS (
  SELECT condition_code, patient_id, list(medication_code ORDER BY start_ts, medication_code) AS pathway
  FROM firsts WHERE condition_code IS NOT NULL GROUP BY ALL
)
SELECT condition_code, pathway, count(*) AS patients,
       count(*) / sum(count(*)) OVER (PARTITION BY condition_code) * 100 AS share
FROM pathways GROUP BY condition_code, pathway
