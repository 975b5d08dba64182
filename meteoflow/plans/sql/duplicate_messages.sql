SELECT value, count(*) AS copies, min("timestamp") AS first_at, max("timestamp") AS last_at
FROM messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
