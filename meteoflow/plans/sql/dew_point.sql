SELECT temp, humidity, CASE WHEN humidity > 0 THEN round_even((237.7 * ((17.27 * CAST(temp AS DOUBLE)) / (237.7 + CAST(temp AS DOUBLE)) + ln(humidity / 100.0))) / (17.27 - ((17.27 * CAST(temp AS DOUBLE)) / (237.7 + CAST(temp AS DOUBLE)) + ln(humidity / 100.0))), 2) END AS dew_point FROM readings
