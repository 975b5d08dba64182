WITH obs AS (
  SELECT DISTINCT * FROM (
    SELECT * EXCLUDE (date) FROM archive
    UNION ALL BY NAME
    SELECT * FROM readings)
  WHERE "timestamp" IS NOT NULL),
c AS (SELECT district, date_trunc('month', CAST(make_timestamp(epoch_us("timestamp") + 25200000000) AS DATE)) AS month, weather_main, count(*) AS n FROM obs GROUP BY ALL)
SELECT district, CAST(month AS DATE) AS month, weather_main, n, n / sum(n) OVER (PARTITION BY district, month) AS share FROM c
