WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nx FROM o)
SELECT topic, "partition", "offset" + 1 AS first_missing, nx - 1 AS last_missing, nx - "offset" - 1 AS missing
FROM n WHERE nx - "offset" > 1
