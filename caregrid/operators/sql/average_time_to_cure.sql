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
SELECT coalesce(CAST(ceil(avg(resolved_date - onset_date)) AS BIGINT), 0) AS average_time_to_cure
FROM c WHERE resolved_date IS NOT NULL
