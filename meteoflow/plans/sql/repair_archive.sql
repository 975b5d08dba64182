WITH used AS (
    SELECT DISTINCT name, json_extract_string(body, '$.name') AS alias
    FROM (SELECT name, CASE WHEN json_valid(body) THEN body END AS body FROM replies WHERE feed = 'current' AND status = 200)
    WHERE json_type(body, '$.name') = 'VARCHAR'
), aliases AS (
    SELECT alias, min(name) AS name FROM used WHERE alias NOT IN (SELECT name FROM places)
    GROUP BY alias HAVING count(*) = 1 AND min(name) IN (SELECT name FROM places)
)
SELECT DISTINCT coalesce(a.name, district) AS district, "timestamp", sunrise, sunset, temp, feels_like, pressure, humidity, clouds,
       visibility, wind_speed, wind_deg, weather_main, weather_description, weather_id, dew_point,
       make_timestamp(epoch_us("timestamp") + 25200000000)::DATE AS date
FROM archive LEFT JOIN aliases a ON district = alias
