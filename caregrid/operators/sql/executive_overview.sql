WITH r AS (
  SELECT patient_id, total_fee, total_fee - coalesce(coverage, 0) AS oop, coverage
  FROM encounters WHERE start_ts >= TIMESTAMPTZ '2026-05-31 00:00:00+00'
)
SELECT 'total_patients' AS kpi, CAST(count(*) AS DOUBLE) AS value FROM patients
UNION ALL SELECT 'current_active_burden', count(*) FILTER (WHERE resolved_date IS NULL) FROM conditions
UNION ALL SELECT 'global_recovery_rate', count(resolved_date) / greatest(count(*), 1) * 100.0 FROM conditions
UNION ALL SELECT 'average_time_to_cure', coalesce(ceil(avg(resolved_date - onset_date)), 0)
          FROM conditions WHERE resolved_date IS NOT NULL
UNION ALL SELECT 'total_revenue_generated', coalesce(CAST(sum(total_fee) AS DOUBLE), 0.0) FROM r
UNION ALL SELECT 'total_covered_amount', coalesce(CAST(sum(coverage) AS DOUBLE), 0.0) FROM r
UNION ALL SELECT 'average_patient_out_of_pocket', coalesce(CAST(sum(oop) AS DOUBLE) / nullif(count(*), 0), 0.0) FROM r
UNION ALL SELECT 'unique_patients_seen', count(DISTINCT patient_id) FROM r
