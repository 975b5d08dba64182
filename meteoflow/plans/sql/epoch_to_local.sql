WITH d AS (
  SELECT reply_id, CASE WHEN json_type(body, '$.dt') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(body, '$.dt') AS BIGINT) END AS dt
  FROM (SELECT reply_id, CASE WHEN json_valid(body) THEN body END AS body FROM replies WHERE feed = 'historical' AND status = 200))
SELECT reply_id, dt, to_timestamp(dt) AS instant, make_timestamp(dt * 1000000 + 25200000000) AS local FROM d WHERE dt IS NOT NULL
