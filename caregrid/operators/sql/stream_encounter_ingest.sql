WITH e AS (
  SELECT encounter_id, start_ts, coalesce(end_ts, TIMESTAMPTZ '2026-06-30 00:00:00+00') AS end_ts, patient_id,
         hospital_id, practitioner_id, encounter_type, reason_code, reason, base_fee, total_fee, coverage,
         diagnosis_code, diagnosis,
         (epoch(coalesce(end_ts, TIMESTAMPTZ '2026-06-30 00:00:00+00')) - epoch(start_ts)) / 3600.0 AS hours,
         total_fee - coalesce(coverage, 0) AS oop
  FROM encounters
)
SELECT DISTINCT encounter_id, start_ts, end_ts, patient_id, hospital_id, practitioner_id, encounter_type, reason_code, reason,
       base_fee, total_fee, coverage, diagnosis_code, diagnosis FROM e
