SELECT * FROM watch_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL
