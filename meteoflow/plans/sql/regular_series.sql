WITH obs AS (
    SELECT * EXCLUDE (date) FROM archive WHERE "timestamp" IS NOT NULL
    UNION SELECT * FROM readings WHERE "timestamp" IS NOT NULL
), slots AS (
    SELECT district, floor(epoch_us("timestamp") / 10800000000)::BIGINT AS s, count(*) AS n,
           avg(temp::DOUBLE) AS temp, avg(humidity::DOUBLE) AS humidity, avg(pressure::DOUBLE) AS pressure
    FROM obs GROUP BY ALL
), wanted AS (SELECT district, unnest(range(min(s), max(s) + 1)) AS s FROM slots GROUP BY district),
ends AS (
    SELECT w.district, w.s, b AS before, a AS after FROM wanted w
    ASOF JOIN slots b ON w.district = b.district AND w.s >= b.s
    ASOF JOIN slots a ON w.district = a.district AND w.s <= a.s
)
SELECT district, to_timestamp(s * 10800) AS slot, CASE WHEN before.s = s THEN before.n ELSE 0 END AS n,
       before.temp + (after.temp - before.temp) * coalesce((s - before.s) / nullif(after.s - before.s, 0), 0) AS temp,
       before.humidity + (after.humidity - before.humidity) * coalesce((s - before.s) / nullif(after.s - before.s, 0), 0) AS humidity,
       before.pressure + (after.pressure - before.pressure) * coalesce((s - before.s) / nullif(after.s - before.s, 0), 0) AS pressure
FROM ends
