WITH e AS (
  SELECT encounter_id, start_ts, coalesce(end_ts, TIMESTAMPTZ '2026-06-30 00:00:00+00') AS end_ts, patient_id,
         hospital_id, practitioner_id, encounter_type, reason_code, reason, base_fee, total_fee, coverage,
         diagnosis_code, diagnosis,
         (epoch(coalesce(end_ts, TIMESTAMPTZ '2026-06-30 00:00:00+00')) - epoch(start_ts)) / 3600.0 AS hours,
         total_fee - coalesce(coverage, 0) AS oop
  FROM encounters
)
SELECT month, strftime(month, '%b %Y') AS label, avg_oop FROM (
  SELECT CAST(date_trunc('month', start_ts AT TIME ZONE 'UTC') AS DATE) AS month,
         floor((2 * CAST(sum(oop) * 100 AS HUGEINT) + count(*)) / (2 * count(*))) / 100 AS avg_oop
  FROM e GROUP BY 1 ORDER BY 1 DESC LIMIT 12)
