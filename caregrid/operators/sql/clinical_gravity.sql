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
, act AS (SELECT patient_id, concept FROM c WHERE resolved_date IS NULL AND patient_id IS NOT NULL),
load AS (SELECT patient_id, count(DISTINCT concept) AS load FROM act GROUP BY patient_id),
sc AS (SELECT concept, CAST(floor(avg(load - 1) + 0.5) AS BIGINT) AS score
       FROM act JOIN load USING (patient_id) GROUP BY concept)
SELECT concept, score, CAST(row_number() OVER (ORDER BY score DESC, concept) AS INTEGER) AS rank
FROM sc ORDER BY score DESC, concept LIMIT 15
