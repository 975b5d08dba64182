WITH c AS (SELECT district, count(*) AS est_n FROM readings GROUP BY district)
SELECT district, est_n FROM c WHERE est_n >= 0.01 * (SELECT count(*) FROM readings)
ORDER BY est_n DESC, district LIMIT 20
