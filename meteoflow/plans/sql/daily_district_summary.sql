WITH obs AS (
  SELECT DISTINCT * FROM (
    SELECT * EXCLUDE (date) FROM archive
    UNION ALL BY NAME
    SELECT * FROM readings)
  WHERE "timestamp" IS NOT NULL)
SELECT district, CAST(make_timestamp(epoch_us("timestamp") + 25200000000) AS DATE) AS date, count(*) AS n, min(temp) AS min_temp, max(temp) AS max_temp,
       avg(CAST(temp AS DOUBLE)) AS mean_temp, avg(CAST(humidity AS DOUBLE)) AS mean_humidity,
       count(*) FILTER (WHERE weather_main = 'Rain') AS rain_n
FROM obs GROUP BY ALL
