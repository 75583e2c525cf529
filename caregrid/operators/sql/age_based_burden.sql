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
, m AS (SELECT CAST(floor((c.onset_date - p.birth_date) / 365.25) AS BIGINT) AS age
        FROM c JOIN patients p ON c.patient_id = p.patient_id)
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_from,
       CAST(floor(age / 10) * 10 AS BIGINT) || '-' || CAST(floor(age / 10) * 10 + 9 AS BIGINT) AS age_band,
       count(*) AS n
FROM m WHERE age BETWEEN 0 AND 119 GROUP BY 1, 2
