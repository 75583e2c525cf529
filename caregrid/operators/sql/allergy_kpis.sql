WITH a AS (
  SELECT *, CASE WHEN severity IS NULL THEN NULL ELSE
           array_to_string(list_transform(string_split(severity, ' '),
             lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') END AS sev
  FROM allergies
)
, g AS (SELECT patient_id, count(*) AS k FROM a GROUP BY patient_id)
SELECT (SELECT count(*) FROM g) AS total_allergic_population,
       count(*) FILTER (WHERE sev = 'Severe') / nullif(count(*), 0) * 100.0 AS severe_anaphylactic_risk_rate,
       count(*) FILTER (WHERE code_system = 'RxNorm') / nullif(count(*), 0) * 100.0 AS drug_hypersensitivity_rate,
       (SELECT count(*) FILTER (WHERE k >= 2) / nullif(count(*), 0) * 100.0 FROM g) AS poly_allergen_patient_rate
FROM a
