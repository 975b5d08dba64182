SELECT name, feed, slot, reply_id, status, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY name, feed, slot ORDER BY fetched_at DESC, reply_id DESC) AS rn FROM replies)
WHERE rn = 1
