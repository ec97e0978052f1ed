WITH rated AS (
  SELECT user_id, item_id FROM ({{usable_ratings}})
  GROUP BY user_id, item_id
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY max(rated_at) DESC NULLS LAST, item_id) <= 50
)
{{matrix_of_rated}}
