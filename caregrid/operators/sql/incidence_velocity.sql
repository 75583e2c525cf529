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
SELECT concept, CAST(month(onset_date) AS INTEGER) AS month, strftime(onset_date, '%b') AS month_name, count(*) AS n
FROM c WHERE onset_date IS NOT NULL AND concept IS NOT NULL AND concept <> ''
GROUP BY concept, month(onset_date), strftime(onset_date, '%b')
