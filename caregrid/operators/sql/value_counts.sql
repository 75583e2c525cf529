SELECT value, n, row_number() OVER (ORDER BY n DESC, value) AS rank
FROM (SELECT description AS value, count(*) AS n FROM conditions WHERE description IS NOT NULL GROUP BY description)
