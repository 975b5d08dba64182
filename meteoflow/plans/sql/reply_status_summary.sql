SELECT feed, CAST(make_timestamp(epoch_us(fetched_at) + 25200000000) AS DATE) AS date, status, count(*) AS n FROM replies GROUP BY ALL
