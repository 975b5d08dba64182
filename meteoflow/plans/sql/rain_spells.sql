WITH obs AS (
  SELECT DISTINCT * FROM (
    SELECT * EXCLUDE (date) FROM archive
    UNION ALL BY NAME
    SELECT * FROM readings)
  WHERE "timestamp" IS NOT NULL),
i AS (SELECT district, "timestamp" AS t, max(CASE WHEN weather_main IN ('Rain', 'Thunderstorm') THEN 1 ELSE 0 END) AS rainy
      FROM obs GROUP BY ALL),
f AS (SELECT *, lag(t) OVER w AS pt, lag(rainy) OVER w AS pr FROM i WINDOW w AS (PARTITION BY district ORDER BY t)),
s AS (SELECT *, CASE WHEN pr = 1 AND epoch_us(t) - epoch_us(pt) <= 6 * 3600000000 THEN 0 ELSE 1 END AS st FROM f WHERE rainy = 1),
g AS (SELECT *, sum(st) OVER (PARTITION BY district ORDER BY t ROWS UNBOUNDED PRECEDING) AS spell FROM s)
SELECT district, min(t) AS start, max(t) AS "end", CAST(count(*) AS INTEGER) AS readings FROM g GROUP BY district, spell
