WITH hist AS (
  SELECT district, "timestamp" FROM archive WHERE "timestamp" IS NOT NULL
  UNION ALL
  SELECT district, "timestamp" FROM readings WHERE "timestamp" IS NOT NULL),
marks AS (SELECT district, max("timestamp") AS latest FROM hist GROUP BY district),
n AS (SELECT DISTINCT name FROM places),
a AS (SELECT n.name, m.latest,
             CAST(epoch_us(TIMESTAMPTZ '2026-03-31 20:00:00+00') - epoch_us(m.latest) AS DOUBLE) / 3600000000.0 AS hours_since
      FROM n LEFT JOIN marks m ON n.name = m.district)
SELECT * FROM a WHERE hours_since IS NULL OR hours_since > 6.0
