SELECT DISTINCT CAST(make_timestamp(epoch_us("timestamp") + 25200000000) AS DATE) AS date FROM readings
