SELECT * FROM ({{usable_ratings}})
QUALIFY row_number() OVER (
  PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, received_at DESC, rating DESC
) = 1
