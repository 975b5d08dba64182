WITH r AS (SELECT *, CAST(make_timestamp(epoch_us("timestamp") + 25200000000) AS DATE) AS date FROM readings),
a AS (SELECT DISTINCT district, "timestamp", sunrise, sunset, temp, feels_like, pressure, humidity, clouds, visibility, wind_speed, wind_deg, weather_main, weather_description, weather_id, dew_point FROM archive),
k AS (SELECT r.date, EXISTS (SELECT 1 FROM a WHERE a.district IS NOT DISTINCT FROM r.district AND a."timestamp" IS NOT DISTINCT FROM r."timestamp" AND a.sunrise IS NOT DISTINCT FROM r.sunrise AND a.sunset IS NOT DISTINCT FROM r.sunset AND a.temp IS NOT DISTINCT FROM r.temp AND a.feels_like IS NOT DISTINCT FROM r.feels_like AND a.pressure IS NOT DISTINCT FROM r.pressure AND a.humidity IS NOT DISTINCT FROM r.humidity AND a.clouds IS NOT DISTINCT FROM r.clouds AND a.visibility IS NOT DISTINCT FROM r.visibility AND a.wind_speed IS NOT DISTINCT FROM r.wind_speed AND a.wind_deg IS NOT DISTINCT FROM r.wind_deg AND a.weather_main IS NOT DISTINCT FROM r.weather_main AND a.weather_description IS NOT DISTINCT FROM r.weather_description AND a.weather_id IS NOT DISTINCT FROM r.weather_id AND a.dew_point IS NOT DISTINCT FROM r.dew_point) AS present FROM r),
ar AS (SELECT date, count(*) AS c FROM archive GROUP BY date)
SELECT k.date, count(*) AS raw_rows, count(*) FILTER (WHERE present) AS already,
       coalesce(max(ar.c), 0) AS archive_rows
FROM k LEFT JOIN ar ON k.date IS NOT DISTINCT FROM ar.date GROUP BY k.date
