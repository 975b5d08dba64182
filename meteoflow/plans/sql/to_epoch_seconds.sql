SELECT reply_id, slot, CAST(floor(epoch_us(slot) / 1000000) AS BIGINT) AS epoch FROM replies
