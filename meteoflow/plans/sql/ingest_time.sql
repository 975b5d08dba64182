SELECT reply_id, fetched_at,
       strftime(make_timestamp(epoch_us(fetched_at) + 25200000000), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_us(fetched_at) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(fetched_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
       || '+07:00' AS "timestamp"
FROM replies WHERE feed = 'current'
