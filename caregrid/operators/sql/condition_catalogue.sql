WITH texts AS (
  SELECT *, trim(description, ' ') AS name FROM conditions
), places AS (
  SELECT *, CASE WHEN name LIKE '%)' AND contains(name, '(') THEN length(name) - instr(reverse(name), '(') + 1 END AS place
  FROM texts
), parts AS (
  SELECT *, trim(CASE WHEN place IS NULL THEN name ELSE left(name, place - 1) END, ' ') AS concept,
         CASE WHEN place IS NULL THEN '' ELSE trim(substr(name, place + 1, length(name) - place - 1), ' ') END AS tag
  FROM places
)
SELECT concept, tag, list_sort(list(DISTINCT code)) AS codes, count(*) AS n,
       count_if(resolved_date IS NULL) AS active, count(DISTINCT patient_id) AS patients
FROM parts GROUP BY concept, tag
