WITH hist AS (
  SELECT district, "timestamp" FROM archive WHERE "timestamp" IS NOT NULL
  UNION ALL
  SELECT district, "timestamp" FROM readings WHERE "timestamp" IS NOT NULL),
s AS (SELECT DISTINCT district, epoch_us("timestamp") // 10800000000 AS s FROM hist),
n AS (SELECT district, s, lead(s) OVER (PARTITION BY district ORDER BY s) AS nx FROM s)
SELECT district, make_timestamptz((s + 1) * 10800000000) AS gap_start, make_timestamptz((nx - 1) * 10800000000) AS gap_end,
       CAST(nx - s - 1 AS INTEGER) AS missing
FROM n WHERE nx - s > 1
