WITH obs AS (
    SELECT * EXCLUDE (date) FROM archive WHERE "timestamp" IS NOT NULL
    UNION SELECT * FROM readings WHERE "timestamp" IS NOT NULL
), means AS (
    SELECT district AS name, floor(epoch_us("timestamp") / 10800000000)::BIGINT AS s, avg(temp::DOUBLE) AS temp
    FROM obs WHERE district IN (SELECT name FROM places) GROUP BY ALL
), near AS (
    SELECT DISTINCT a.name, b.name AS other FROM places a JOIN places b ON a.name <> b.name
    WHERE 2 * 6371.0 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 10
), around AS (
    SELECT near.name, s, count(*)::INT AS neighbours, median(temp) AS neighbour_temp
    FROM near JOIN means ON means.name = other GROUP BY ALL HAVING count(*) >= 3
)
SELECT name, to_timestamp(s * 10800) AS slot, temp, neighbours, neighbour_temp
FROM means JOIN around USING (name, s) WHERE abs(temp - neighbour_temp) > 2
