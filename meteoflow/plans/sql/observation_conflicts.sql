WITH obs AS (
  SELECT DISTINCT * FROM (
    SELECT * EXCLUDE (date) FROM archive
    UNION ALL BY NAME
    SELECT * FROM readings)
  WHERE "timestamp" IS NOT NULL)
SELECT district, "timestamp", CAST(count(*) AS INTEGER) AS variants FROM obs GROUP BY ALL HAVING count(*) >= 2
