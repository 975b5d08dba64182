SELECT DISTINCT "timestamp", CASE WHEN "timestamp" IS NOT NULL THEN strftime(make_timestamp(epoch_us("timestamp") + 25200000000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us("timestamp") % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us("timestamp") % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+07:00' END AS iso FROM readings WHERE "timestamp" IS NOT NULL
