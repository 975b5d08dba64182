WITH cur AS (
  SELECT reply_id,
         CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS district,
         CASE WHEN fetched_at IS NOT NULL THEN strftime(make_timestamp(epoch_us(fetched_at) + 25200000000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us(fetched_at) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(fetched_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+07:00' END AS "timestamp",
         CASE WHEN to_timestamp(CASE WHEN json_type(body, '$.sys.sunrise') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.sys.sunrise') AS BIGINT) END) IS NOT NULL THEN strftime(make_timestamp(epoch_us(to_timestamp(CASE WHEN json_type(body, '$.sys.sunrise') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.sys.sunrise') AS BIGINT) END)) + 25200000000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us(to_timestamp(CASE WHEN json_type(body, '$.sys.sunrise') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.sys.sunrise') AS BIGINT) END)) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(to_timestamp(CASE WHEN json_type(body, '$.sys.sunrise') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.sys.sunrise') AS BIGINT) END)) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+07:00' END AS sunrise,
         CASE WHEN to_timestamp(CASE WHEN json_type(body, '$.sys.sunset') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.sys.sunset') AS BIGINT) END) IS NOT NULL THEN strftime(make_timestamp(epoch_us(to_timestamp(CASE WHEN json_type(body, '$.sys.sunset') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.sys.sunset') AS BIGINT) END)) + 25200000000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us(to_timestamp(CASE WHEN json_type(body, '$.sys.sunset') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.sys.sunset') AS BIGINT) END)) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(to_timestamp(CASE WHEN json_type(body, '$.sys.sunset') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.sys.sunset') AS BIGINT) END)) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+07:00' END AS sunset,
         CASE WHEN json_type(body, '$.main.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) END AS temp,
         CASE WHEN json_type(body, '$.main.feels_like') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.main.feels_like') AS DOUBLE) END AS feels_like,
         CASE WHEN json_type(body, '$.main.pressure') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.main.pressure') AS DOUBLE) END AS pressure,
         CASE WHEN json_type(body, '$.main.humidity') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.main.humidity') AS INTEGER) END AS humidity,
         CASE WHEN json_type(body, '$.clouds.all') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.clouds.all') AS INTEGER) END AS clouds,
         CASE WHEN json_type(body, '$.visibility') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.visibility') AS INTEGER) END AS visibility,
         CASE WHEN json_type(body, '$.wind.speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.wind.speed') AS DOUBLE) END AS wind_speed,
         CASE WHEN json_type(body, '$.wind.deg') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.wind.deg') AS INTEGER) END AS wind_deg,
         CASE WHEN json_type(body, '$.weather[0].main') = 'VARCHAR' THEN json_extract_string(body, '$.weather[0].main') END AS weather_main,
         CASE WHEN json_type(body, '$.weather[0].description') = 'VARCHAR' THEN json_extract_string(body, '$.weather[0].description') END AS weather_description,
         CASE WHEN json_type(body, '$.weather[0].id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.weather[0].id') AS INTEGER) END AS weather_id
  FROM (SELECT reply_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS body
        FROM replies WHERE feed = 'current' AND status = 200)),
cur_n AS (SELECT *, CASE WHEN humidity > 0 THEN round_even((237.7 * ((17.27 * temp) / (237.7 + temp) + ln(humidity / 100.0))) / (17.27 - ((17.27 * temp) / (237.7 + temp) + ln(humidity / 100.0))), 2) END AS dew_point FROM cur), his_n AS (
  SELECT reply_id, name AS district,
         CASE WHEN to_timestamp(CASE WHEN json_type(body, '$.dt') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.dt') AS BIGINT) END) IS NOT NULL THEN strftime(make_timestamp(epoch_us(to_timestamp(CASE WHEN json_type(body, '$.dt') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.dt') AS BIGINT) END)) + 25200000000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us(to_timestamp(CASE WHEN json_type(body, '$.dt') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.dt') AS BIGINT) END)) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(to_timestamp(CASE WHEN json_type(body, '$.dt') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.dt') AS BIGINT) END)) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+07:00' END AS "timestamp",
         CASE WHEN to_timestamp(CASE WHEN json_type(body, '$.sunrise') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.sunrise') AS BIGINT) END) IS NOT NULL THEN strftime(make_timestamp(epoch_us(to_timestamp(CASE WHEN json_type(body, '$.sunrise') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.sunrise') AS BIGINT) END)) + 25200000000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us(to_timestamp(CASE WHEN json_type(body, '$.sunrise') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.sunrise') AS BIGINT) END)) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(to_timestamp(CASE WHEN json_type(body, '$.sunrise') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.sunrise') AS BIGINT) END)) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+07:00' END AS sunrise,
         CASE WHEN to_timestamp(CASE WHEN json_type(body, '$.sunset') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.sunset') AS BIGINT) END) IS NOT NULL THEN strftime(make_timestamp(epoch_us(to_timestamp(CASE WHEN json_type(body, '$.sunset') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.sunset') AS BIGINT) END)) + 25200000000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us(to_timestamp(CASE WHEN json_type(body, '$.sunset') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.sunset') AS BIGINT) END)) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(to_timestamp(CASE WHEN json_type(body, '$.sunset') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.sunset') AS BIGINT) END)) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+07:00' END AS sunset,
         CASE WHEN json_type(body, '$.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.temp') AS DOUBLE) END AS temp,
         CASE WHEN json_type(body, '$.feels_like') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.feels_like') AS DOUBLE) END AS feels_like,
         CASE WHEN json_type(body, '$.pressure') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.pressure') AS DOUBLE) END AS pressure,
         CASE WHEN json_type(body, '$.humidity') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.humidity') AS INTEGER) END AS humidity,
         CASE WHEN json_type(body, '$.clouds') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.clouds') AS INTEGER) END AS clouds,
         CASE WHEN json_type(body, '$.visibility') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.visibility') AS INTEGER) END AS visibility,
         CASE WHEN json_type(body, '$.wind_speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.wind_speed') AS DOUBLE) END AS wind_speed,
         CASE WHEN json_type(body, '$.wind_deg') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.wind_deg') AS INTEGER) END AS wind_deg,
         CASE WHEN json_type(body, '$.weather[0].main') = 'VARCHAR' THEN json_extract_string(body, '$.weather[0].main') END AS weather_main,
         CASE WHEN json_type(body, '$.weather[0].description') = 'VARCHAR' THEN json_extract_string(body, '$.weather[0].description') END AS weather_description,
         CASE WHEN json_type(body, '$.weather[0].id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.weather[0].id') AS INTEGER) END AS weather_id,
         CASE WHEN json_type(body, '$.dew_point') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.dew_point') AS DOUBLE) END AS dew_point
  FROM (SELECT reply_id, name, CASE WHEN json_valid(body) THEN body END AS body
        FROM replies WHERE feed = 'historical' AND status = 200)),
n AS (SELECT reply_id, district, "timestamp", sunrise, sunset, temp, feels_like, pressure, humidity, clouds, visibility, wind_speed, wind_deg, weather_main, weather_description, weather_id, dew_point FROM cur_n UNION ALL SELECT reply_id, district, "timestamp", sunrise, sunset, temp, feels_like, pressure, humidity, clouds, visibility, wind_speed, wind_deg, weather_main, weather_description, weather_id, dew_point FROM his_n)
SELECT reply_id, district, "timestamp", sunrise, sunset, CAST(temp AS FLOAT) AS temp,
       CAST(feels_like AS FLOAT) AS feels_like, CAST(pressure AS FLOAT) AS pressure, humidity, clouds, visibility,
       CAST(wind_speed AS FLOAT) AS wind_speed, wind_deg, weather_main, weather_description, weather_id,
       CAST(dew_point AS FLOAT) AS dew_point
FROM n WHERE district IS NOT NULL AND "timestamp" IS NOT NULL AND sunrise IS NOT NULL AND sunset IS NOT NULL AND temp IS NOT NULL AND feels_like IS NOT NULL AND pressure IS NOT NULL AND humidity IS NOT NULL AND clouds IS NOT NULL AND visibility IS NOT NULL AND wind_speed IS NOT NULL AND wind_deg IS NOT NULL AND weather_main IS NOT NULL AND weather_description IS NOT NULL AND weather_id IS NOT NULL AND dew_point IS NOT NULL
