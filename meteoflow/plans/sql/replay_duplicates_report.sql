WITH r AS (SELECT *, CAST(make_timestamp(epoch_us("timestamp") + 25200000000) AS DATE) AS date FROM readings),
c AS (SELECT district, date, count(*) AS k FROM r GROUP BY date, district, "timestamp", sunrise, sunset, temp, feels_like, pressure, humidity, clouds, visibility, wind_speed, wind_deg, weather_main, weather_description, weather_id, dew_point)
SELECT district, date, sum(k) AS "rows", count(*) AS distinct_rows, sum(k) - count(*) AS extra
FROM c GROUP BY district, date HAVING max(k) > 1
