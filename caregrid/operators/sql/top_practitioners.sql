WITH e AS (
  SELECT encounter_id, start_ts, coalesce(end_ts, TIMESTAMPTZ '2026-06-30 00:00:00+00') AS end_ts, patient_id,
         hospital_id, practitioner_id, encounter_type, reason_code, reason, base_fee, total_fee, coverage,
         diagnosis_code, diagnosis,
         (epoch(coalesce(end_ts, TIMESTAMPTZ '2026-06-30 00:00:00+00')) - epoch(start_ts)) / 3600.0 AS hours,
         total_fee - coalesce(coverage, 0) AS oop
  FROM encounters
)
, top AS (SELECT practitioner_id, count(*) AS n FROM e GROUP BY practitioner_id
          ORDER BY n DESC, practitioner_id ASC NULLS LAST LIMIT 10)
SELECT practitioner_id, n, CAST(row_number() OVER (ORDER BY n DESC, practitioner_id) AS INTEGER) AS rank
FROM top WHERE practitioner_id IS NOT NULL
