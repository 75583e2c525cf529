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
SELECT concept, patients, CAST(row_number() OVER (ORDER BY patients DESC, concept) AS INTEGER) AS rank
FROM (SELECT concept, count(*) AS patients FROM (
        SELECT patient_id, concept FROM c WHERE tag = 'disorder' AND patient_id IS NOT NULL
        GROUP BY patient_id, concept HAVING count(*) >= 2) GROUP BY concept)
ORDER BY patients DESC, concept LIMIT 10
