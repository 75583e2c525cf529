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
, d AS (SELECT * FROM c WHERE tag = 'disorder'),
rec AS (SELECT concept, count(*) AS recurring_patients FROM (
          SELECT concept, patient_id FROM d WHERE patient_id IS NOT NULL GROUP BY concept, patient_id HAVING count(*) >= 2)
        GROUP BY concept)
SELECT concept, count(*) AS n_rows, count(*) FILTER (WHERE resolved_date IS NULL) AS active_rows,
       count(DISTINCT patient_id) AS patients, coalesce(max(rec.recurring_patients), 0) AS recurring_patients,
       CAST(floor(avg(resolved_date - onset_date)) AS BIGINT) AS avg_days_to_resolve
FROM d LEFT JOIN rec USING (concept) GROUP BY concept
