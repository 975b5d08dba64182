SELECT reply_id, name, feed, slot, body, fetched_at FROM replies WHERE status = 200
