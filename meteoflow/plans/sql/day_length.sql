WITH obs AS (
  SELECT DISTINCT * FROM (
    SELECT * EXCLUDE (date) FROM archive
    UNION ALL BY NAME
    SELECT * FROM readings)
  WHERE "timestamp" IS NOT NULL),
p AS (SELECT DISTINCT district, sunrise, sunset FROM obs)
SELECT district, sunrise, sunset, CAST(make_timestamp(epoch_us(CASE WHEN regexp_matches(sunrise, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$') THEN TRY_CAST(sunrise AS TIMESTAMPTZ) END) + 25200000000) AS DATE) AS date,
       CAST(epoch_us(CASE WHEN regexp_matches(sunset, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$') THEN TRY_CAST(sunset AS TIMESTAMPTZ) END) - epoch_us(CASE WHEN regexp_matches(sunrise, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$') THEN TRY_CAST(sunrise AS TIMESTAMPTZ) END) AS DOUBLE) / 60000000.0 AS minutes
FROM p
