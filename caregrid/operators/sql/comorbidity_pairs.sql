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
, pc AS (SELECT DISTINCT patient_id, concept FROM c WHERE patient_id IS NOT NULL)
SELECT a.concept AS concept_a, b.concept AS concept_b, count(*) AS patients
FROM pc a JOIN pc b ON a.patient_id = b.patient_id AND a.concept < b.concept
GROUP BY a.concept, b.concept
