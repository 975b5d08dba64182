WITH obs AS (
  SELECT DISTINCT * FROM (
    SELECT * EXCLUDE (date) FROM archive
    UNION ALL BY NAME
    SELECT * FROM readings)
  WHERE "timestamp" IS NOT NULL)
SELECT district, "timestamp", temp,
       count(*) OVER w AS n_24h, avg(CAST(temp AS DOUBLE)) OVER w AS avg_24h
FROM obs
WINDOW w AS (PARTITION BY district ORDER BY "timestamp" RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW)
