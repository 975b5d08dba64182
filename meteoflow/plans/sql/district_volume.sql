WITH c AS (SELECT district, count(*) AS n FROM readings GROUP BY district)
SELECT district, n, n / (SELECT count(*) FROM readings) AS share, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank FROM c
