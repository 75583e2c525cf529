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
, e AS (SELECT DISTINCT patient_id, concept, onset_date FROM c
        WHERE patient_id IS NOT NULL AND onset_date IS NOT NULL),
edges AS (SELECT a.concept AS src, b.concept AS dst, count(*) AS n
          FROM e a JOIN e b ON a.patient_id = b.patient_id
          WHERE a.concept <> b.concept AND b.onset_date - a.onset_date BETWEEN 1 AND 365
          GROUP BY a.concept, b.concept),
p AS (SELECT src, dst, n, floor(n / sum(n) OVER (PARTITION BY src) * 100 + 0.5) / 100 AS probability FROM edges)
SELECT src, dst, n, probability,
       row_number() OVER (ORDER BY n DESC, probability DESC, src, dst) AS rank
FROM p
