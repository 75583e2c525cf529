WITH e AS (
  SELECT encounter_id, start_ts, coalesce(end_ts, TIMESTAMPTZ '2026-06-30 00:00:00+00') AS end_ts, patient_id,
         hospital_id, practitioner_id, encounter_type, reason_code, reason, base_fee, total_fee, coverage,
         diagnosis_code, diagnosis,
         (epoch(coalesce(end_ts, TIMESTAMPTZ '2026-06-30 00:00:00+00')) - epoch(start_ts)) / 3600.0 AS hours,
         total_fee - coalesce(coverage, 0) AS oop
  FROM encounters
)
, m AS (SELECT reason, sum(total_fee) / count(*) AS mean FROM e WHERE reason IS NOT NULL GROUP BY reason)
SELECT reason, floor((CAST(mean AS DOUBLE)) * 100 + 0.5) / 100 AS avg_fee,
       CAST(row_number() OVER (ORDER BY mean DESC, reason) AS INTEGER) AS rank
FROM m ORDER BY mean DESC, reason LIMIT 10
