SELECT user_id, item_id, rating, rated_at, received_at FROM ({{current_ratings}})
