WITH hist AS (
  SELECT district, "timestamp" FROM archive WHERE "timestamp" IS NOT NULL
  UNION ALL
  SELECT district, "timestamp" FROM readings WHERE "timestamp" IS NOT NULL),
marks AS (SELECT district, max("timestamp") AS latest FROM hist GROUP BY district)
SELECT district, latest FROM marks
