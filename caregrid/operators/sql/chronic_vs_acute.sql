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
SELECT course, n, sum(n) OVER () AS total FROM (
  SELECT CASE WHEN coalesce(resolved_date, DATE '2026-06-30') - onset_date >= 90 THEN 'chronic' ELSE 'acute' END AS course,
         count(patient_id) AS n
  FROM c WHERE tag = 'disorder' GROUP BY 1)
