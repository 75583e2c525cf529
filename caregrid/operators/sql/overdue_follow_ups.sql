WITH chronic AS (
  SELECT patient_id, list(DISTINCT code ORDER BY code) AS conditions FROM conditions
  WHERE strpos(description, '(') > 0 AND right(description, 1) = ')'
    AND trim(substring(description, strpos(description, '(') + 1,
                       length(description) - strpos(description, '(') - 1)) = 'disorder'
    AND resolved_date IS NULL AND onset_date <= DATE '2026-06-30' - 90
  GROUP BY patient_id
), visits AS (
  SELECT patient_id, max(start_ts) AS last_visit FROM encounters GROUP BY patient_id
)
SELECT patient_id, conditions, last_visit
FROM (SELECT patient_id FROM patients GROUP BY patient_id HAVING max(death_date) IS NULL)
JOIN chronic USING (patient_id) LEFT JOIN visits USING (patient_id)
WHERE last_visit IS NULL OR last_visit < TIMESTAMPTZ '2025-06-30 00:00:00+00'
