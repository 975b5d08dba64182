WITH obs AS (
  SELECT DISTINCT * FROM (
    SELECT * EXCLUDE (date) FROM archive
    UNION ALL BY NAME
    SELECT * FROM readings)
  WHERE "timestamp" IS NOT NULL),
d AS (SELECT CAST(make_timestamp(epoch_us("timestamp") + 25200000000) AS DATE) AS date, district FROM obs)
SELECT date,
       count(DISTINCT district) FILTER (WHERE district IN (SELECT name FROM places)) AS reporting,
       count(DISTINCT district) FILTER (WHERE district IN (SELECT name FROM places)) / (SELECT count(DISTINCT name) FROM places) AS share,
       count(*) AS observations
FROM d GROUP BY date
