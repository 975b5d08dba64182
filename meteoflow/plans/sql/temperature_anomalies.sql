WITH obs AS (
  SELECT DISTINCT * FROM (
    SELECT * EXCLUDE (date) FROM archive
    UNION ALL BY NAME
    SELECT * FROM readings)
  WHERE "timestamp" IS NOT NULL),
s AS (SELECT district, count(*) AS c, avg(CAST(temp AS DOUBLE)) AS m, stddev_samp(CAST(temp AS DOUBLE)) AS sd FROM obs GROUP BY district)
SELECT o.district, o."timestamp", o.temp, (CAST(o.temp AS DOUBLE) - s.m) / s.sd AS z
FROM obs o JOIN s ON o.district = s.district
WHERE s.c >= 2 AND s.sd > 0 AND abs(CAST(o.temp AS DOUBLE) - s.m) >= 3 * s.sd
