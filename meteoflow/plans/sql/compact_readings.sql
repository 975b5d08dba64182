WITH r AS (SELECT *, CAST(make_timestamp(epoch_us("timestamp") + 25200000000) AS DATE) AS date FROM readings),
t AS (SELECT DISTINCT date FROM r)
SELECT * FROM archive a WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.date IS NOT DISTINCT FROM a.date)
UNION ALL
SELECT DISTINCT * FROM (
  SELECT * FROM archive a WHERE EXISTS (SELECT 1 FROM t WHERE t.date IS NOT DISTINCT FROM a.date)
  UNION ALL BY NAME SELECT * FROM r)
