WITH obs AS (
  SELECT DISTINCT * FROM (
    SELECT * EXCLUDE (date) FROM archive
    UNION ALL BY NAME
    SELECT * FROM readings)
  WHERE "timestamp" IS NOT NULL)
SELECT district, CAST(hour(make_timestamp(epoch_us("timestamp") + 25200000000)) AS INTEGER) AS hour, count(*) AS n,
       avg(CAST(temp AS DOUBLE)) AS mean_temp, avg(CAST(humidity AS DOUBLE)) AS mean_humidity
FROM obs GROUP BY ALL
