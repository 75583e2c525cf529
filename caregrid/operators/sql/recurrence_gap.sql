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
, g AS (
  SELECT concept,
         onset_date - lag(resolved_date) OVER (PARTITION BY patient_id, concept
                                               ORDER BY onset_date ASC NULLS LAST, resolved_date ASC NULLS LAST) AS gap
  FROM c)
SELECT concept, CAST(trunc(avg(gap)) AS BIGINT) AS avg_gap_days FROM g WHERE gap > 0 GROUP BY concept
