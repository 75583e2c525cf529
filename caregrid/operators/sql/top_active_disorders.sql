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
SELECT concept, n, CAST(row_number() OVER (ORDER BY n DESC, concept) AS INTEGER) AS rank
FROM (SELECT concept, count(patient_id) AS n FROM c
      WHERE resolved_date IS NULL AND tag = 'disorder' GROUP BY concept)
ORDER BY n DESC, concept LIMIT 10
