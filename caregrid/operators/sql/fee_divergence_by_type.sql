WITH e AS (
  SELECT encounter_id, start_ts, coalesce(end_ts, TIMESTAMPTZ '2026-06-30 00:00:00+00') AS end_ts, patient_id,
         hospital_id, practitioner_id, encounter_type, reason_code, reason, base_fee, total_fee, coverage,
         diagnosis_code, diagnosis,
         (epoch(coalesce(end_ts, TIMESTAMPTZ '2026-06-30 00:00:00+00')) - epoch(start_ts)) / 3600.0 AS hours,
         total_fee - coalesce(coverage, 0) AS oop
  FROM encounters
)
SELECT encounter_type, floor((2 * CAST(sum(base_fee) * 100 AS HUGEINT) + count(*)) / (2 * count(*))) / 100 AS base,
       floor((2 * CAST(sum(total_fee) * 100 AS HUGEINT) + count(*)) / (2 * count(*))) / 100 AS total
FROM e WHERE encounter_type IS NOT NULL AND encounter_type <> '' GROUP BY encounter_type
