WITH e AS (SELECT district, CAST(dew_point AS DOUBLE) AS dp, CASE WHEN humidity > 0 THEN round_even((237.7 * ((17.27 * CAST(temp AS DOUBLE)) / (237.7 + CAST(temp AS DOUBLE)) + ln(humidity / 100.0))) / (17.27 - ((17.27 * CAST(temp AS DOUBLE)) / (237.7 + CAST(temp AS DOUBLE)) + ln(humidity / 100.0))), 2) END AS ex FROM readings)
SELECT district, count(ex) AS n, count(*) FILTER (WHERE abs(dp - ex) > 0.05) AS mismatched, max(abs(dp - ex)) AS max_diff
FROM e GROUP BY district
