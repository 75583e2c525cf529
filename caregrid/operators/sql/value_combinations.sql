SELECT [code_system, agent] AS "values", count(*) AS n,
       row_number() OVER (ORDER BY count(*) DESC, code_system, agent) AS rank
FROM allergies WHERE code_system IS NOT NULL AND agent IS NOT NULL GROUP BY code_system, agent
