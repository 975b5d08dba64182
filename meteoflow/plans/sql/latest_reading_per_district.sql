WITH obs AS (
  SELECT DISTINCT * FROM (
    SELECT * EXCLUDE (date) FROM archive
    UNION ALL BY NAME
    SELECT * FROM readings)
  WHERE "timestamp" IS NOT NULL),
latest AS (SELECT district, max("timestamp") AS ts FROM obs GROUP BY district)
SELECT obs.* FROM obs JOIN latest ON obs.district = latest.district AND obs."timestamp" = latest.ts
