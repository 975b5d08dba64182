WITH hist AS (
  SELECT district, "timestamp" FROM archive WHERE "timestamp" IS NOT NULL
  UNION ALL
  SELECT district, "timestamp" FROM readings WHERE "timestamp" IS NOT NULL),
marks AS (SELECT district, max("timestamp") AS latest FROM hist GROUP BY district),
plan AS (
  SELECT p.name AS district, p.lat, p.lon, CAST(s.i AS INTEGER) AS slot_no,
         make_timestamptz(epoch_us(coalesce(
             make_timestamptz(epoch_us(m.latest) // 3600000000 * 3600000000),
             make_timestamptz(epoch_us(TIMESTAMPTZ '2026-03-31 20:00:00+00') // 3600000000 * 3600000000 - 5 * 86400000000)))
           - s.i * 3 * 3600000000) AS slot
  FROM places p LEFT JOIN marks m ON p.name = m.district
  CROSS JOIN range(1, 41) AS s(i))
SELECT DISTINCT district, slot FROM plan
WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.district = plan.district AND h."timestamp" = plan.slot)
