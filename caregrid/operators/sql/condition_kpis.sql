WITH c AS (
  SELECT onset_date, resolved_date, patient_id, encounter_id, code,
         CASE WHEN strpos(description, '(') > 0
              THEN trim(substring(description, 1, strpos(description, '(') - 1)) ELSE '' END AS concept,
         CASE WHEN strpos(description, '(') > 0 AND right(description, 1) = ')'
              THEN trim(substring(description, strpos(description, '(') + 1,
                                  length(description) - strpos(description, '(') - 1))
              ELSE '' END AS tag
  FROM conditions
)
SELECT count(*) FILTER (WHERE resolved_date IS NULL) AS current_active_burden,
       count(resolved_date) / greatest(count(*), 1) * 100.0 AS global_recovery_rate,
       count(*) FILTER (WHERE onset_date >= DATE '2026-06-30' - INTERVAL 30 DAY) AS admissions_last_30_days,
       count(*) AS total_diagnoses,
       (SELECT count(*) FROM (SELECT DISTINCT concept FROM c)) AS unique_conditions,
       count(*) FILTER (WHERE resolved_date IS NULL AND DATE '2026-06-30' - onset_date >= 90) AS chronic_condition_burden
FROM c
