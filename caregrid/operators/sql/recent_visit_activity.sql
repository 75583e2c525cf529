WITH e AS (
  SELECT encounter_id, start_ts, coalesce(end_ts, TIMESTAMPTZ '2026-06-30 00:00:00+00') AS end_ts, patient_id,
         hospital_id, practitioner_id, encounter_type, reason_code, reason, base_fee, total_fee, coverage,
         diagnosis_code, diagnosis,
         (epoch(coalesce(end_ts, TIMESTAMPTZ '2026-06-30 00:00:00+00')) - epoch(start_ts)) / 3600.0 AS hours,
         total_fee - coalesce(coverage, 0) AS oop
  FROM encounters
), r AS (SELECT * FROM e WHERE start_ts >= TIMESTAMPTZ '2026-05-31 00:00:00+00')
SELECT count(*) AS total_visit_volume, coalesce(avg(hours), 0.0) AS average_encounter_duration_hours,
       count(DISTINCT patient_id) AS unique_patients_seen,
       coalesce(count(*) / nullif((SELECT count(*) FROM (SELECT DISTINCT practitioner_id FROM r)), 0), 0.0) AS average_practitioner_load
FROM r
