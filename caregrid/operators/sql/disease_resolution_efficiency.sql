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
, per AS (
  SELECT concept, count(patient_id) AS frequency,
         CAST(floor(avg(resolved_date - onset_date)) AS BIGINT) AS d
  FROM c WHERE resolved_date IS NOT NULL AND tag = 'disorder' GROUP BY concept
), kept AS (
  SELECT concept, frequency, CASE WHEN d = 0 THEN 1 ELSE d END AS avg_days FROM per
  ORDER BY avg_days, frequency DESC, concept LIMIT 20
)
SELECT concept, frequency, avg_days,
       CAST(row_number() OVER (ORDER BY avg_days DESC, frequency DESC, concept) AS INTEGER) AS rank
FROM kept
