WITH hist AS (
  SELECT district, "timestamp" FROM archive WHERE "timestamp" IS NOT NULL
  UNION ALL
  SELECT district, "timestamp" FROM readings WHERE "timestamp" IS NOT NULL),
marks AS (SELECT district, max("timestamp") AS latest FROM hist GROUP BY district),
n AS (SELECT DISTINCT name FROM places)
SELECT n.name,
       coalesce(make_timestamptz(epoch_us(m.latest) // 3600000000 * 3600000000),
                make_timestamptz(epoch_us(TIMESTAMPTZ '2026-03-31 20:00:00+00') // 3600000000 * 3600000000 - 5 * 86400000000)) AS anchor,
       m.latest IS NOT NULL AS from_history
FROM n LEFT JOIN marks m ON n.name = m.district
