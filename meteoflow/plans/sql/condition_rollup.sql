WITH obs AS (
  SELECT DISTINCT * FROM (
    SELECT * EXCLUDE (date) FROM archive
    UNION ALL BY NAME
    SELECT * FROM readings)
  WHERE "timestamp" IS NOT NULL)
SELECT CAST(make_timestamp(epoch_us("timestamp") + 25200000000) AS DATE) AS date, weather_main, weather_description,
       CAST(CASE grouping(date, weather_main, weather_description) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       count(*) AS n
FROM obs GROUP BY ROLLUP (date, weather_main, weather_description)
