WITH a AS (
  SELECT *, CASE WHEN severity IS NULL THEN NULL ELSE
           array_to_string(list_transform(string_split(severity, ' '),
             lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') END AS sev
  FROM allergies
)
SELECT agent, n, CAST(row_number() OVER (ORDER BY n DESC, agent ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT agent, count(*) AS n FROM a GROUP BY agent) ORDER BY n DESC, agent ASC NULLS LAST LIMIT 10
