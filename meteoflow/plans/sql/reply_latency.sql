SELECT feed, CAST(make_timestamp(epoch_us(slot) + 25200000000) AS DATE) AS date, count(*) AS n,
       avg(CAST(epoch_us(fetched_at) - epoch_us(slot) AS DOUBLE) / 1e6) AS mean_delay_s,
       max(CAST(epoch_us(fetched_at) - epoch_us(slot) AS DOUBLE) / 1e6) AS max_delay_s
FROM replies GROUP BY ALL
