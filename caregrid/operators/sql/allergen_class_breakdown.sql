WITH a AS (
  SELECT *, CASE WHEN severity IS NULL THEN NULL ELSE
           array_to_string(list_transform(string_split(severity, ' '),
             lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') END AS sev
  FROM allergies
)
SELECT agent_class, count(*) AS n FROM a WHERE agent_class IS NOT NULL GROUP BY agent_class
