WITH e AS (
  SELECT encounter_id, start_ts, coalesce(end_ts, TIMESTAMPTZ '2026-06-30 00:00:00+00') AS end_ts, patient_id,
         hospital_id, practitioner_id, encounter_type, reason_code, reason, base_fee, total_fee, coverage,
         diagnosis_code, diagnosis,
         (epoch(coalesce(end_ts, TIMESTAMPTZ '2026-06-30 00:00:00+00')) - epoch(start_ts)) / 3600.0 AS hours,
         total_fee - coalesce(coverage, 0) AS oop
  FROM encounters
), r AS (SELECT * FROM e WHERE start_ts >= TIMESTAMPTZ '2026-05-31 00:00:00+00')
SELECT coalesce(CAST(sum(total_fee) AS DOUBLE), 0.0) AS total_revenue_generated,
       coalesce(CAST(sum(oop) AS DOUBLE) / nullif(count(*), 0), 0.0) AS average_patient_out_of_pocket,
       coalesce(CAST(sum(base_fee) AS DOUBLE) / nullif(count(*), 0), 0.0) AS average_base_fee,
       coalesce(CAST(sum(coverage) AS DOUBLE), 0.0) AS total_covered_amount
FROM r
