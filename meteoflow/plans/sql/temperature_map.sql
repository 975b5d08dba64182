WITH obs AS (
    SELECT * EXCLUDE (date) FROM archive WHERE "timestamp" IS NOT NULL
    UNION SELECT * FROM readings WHERE "timestamp" IS NOT NULL
), means AS (
    SELECT district AS name, floor(epoch_us("timestamp") / 10800000000)::BIGINT AS s, avg(temp::DOUBLE) AS temp
    FROM obs WHERE isfinite(temp) GROUP BY ALL
), stations AS (
    SELECT DISTINCT name, lat, lon FROM places WHERE lat IS NOT NULL AND lon IS NOT NULL
), points AS (
    SELECT name, y::INT AS lat10, x::INT AS lon10,
        2 * 6371.0 * asin(least(1, sqrt(pow(sin(radians(y / 10 - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(y / 10)) * pow(sin(radians(x / 10 - lon) / 2), 2)))) AS d
    FROM stations, LATERAL (SELECT unnest(range(floor(lat * 10)::BIGINT - 3, floor(lat * 10)::BIGINT + 5)) AS y),
        LATERAL (SELECT unnest(range(floor(lon * 10)::BIGINT - 3, floor(lon * 10)::BIGINT + 5)) AS x)
)
SELECT lat10, lon10, to_timestamp(s * 10800) AS slot, count(*) AS stations,
    sum(temp / (1 + d * d)) / sum(1 / (1 + d * d)) AS temp
FROM means JOIN points USING (name) WHERE d <= 15 GROUP BY lat10, lon10, s
