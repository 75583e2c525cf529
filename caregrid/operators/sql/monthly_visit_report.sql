WITH e AS (
  SELECT encounter_id, start_ts, coalesce(end_ts, TIMESTAMPTZ '2026-06-30 00:00:00+00') AS end_ts, patient_id,
         hospital_id, practitioner_id, encounter_type, reason_code, reason, base_fee, total_fee, coverage,
         diagnosis_code, diagnosis,
         (epoch(coalesce(end_ts, TIMESTAMPTZ '2026-06-30 00:00:00+00')) - epoch(start_ts)) / 3600.0 AS hours,
         total_fee - coalesce(coverage, 0) AS oop
  FROM encounters
)
, mp AS (SELECT CAST(date_trunc('month', start_ts AT TIME ZONE 'UTC') AS DATE) AS month, patient_id, count(*) AS k
         FROM e GROUP BY 1, 2),
rep AS (SELECT month, count(patient_id) AS unique_patients,
               count(*) FILTER (WHERE patient_id IS NOT NULL AND k >= 2) AS repeat_patients FROM mp GROUP BY month)
SELECT CAST(date_trunc('month', start_ts AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS visits,
       CAST(sum(total_fee) AS DECIMAL(28,2)) AS revenue, max(rep.unique_patients) AS unique_patients,
       max(rep.repeat_patients) AS repeat_patients, floor((2 * CAST(sum(oop) * 100 AS HUGEINT) + count(*)) / (2 * count(*))) / 100 AS avg_oop
FROM e JOIN rep ON CAST(date_trunc('month', e.start_ts AT TIME ZONE 'UTC') AS DATE) = rep.month GROUP BY 1
