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
, k AS (SELECT concept, count(*) AS k FROM c GROUP BY concept)
SELECT a.concept AS concept_a, b.concept AS concept_b, a.k * b.k AS n
FROM k a JOIN k b ON a.concept IS DISTINCT FROM b.concept
