WITH sets AS (
  SELECT DISTINCT user_id, item_id, rating, change_id FROM rating_changes
  WHERE change_kind = 'set' AND user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
), versions AS (SELECT user_id, item_id, rating, NULL AS change_id FROM ({{current_ratings}}) UNION ALL FROM sets)
SELECT * FROM versions v
WHERE NOT EXISTS (
  FROM rating_changes c
  WHERE c.user_id = v.user_id AND (v.change_id IS NULL OR c.change_id > v.change_id)
    AND (c.change_kind = 'close'
         OR c.item_id = v.item_id AND (c.change_kind = 'remove' OR c.change_kind = 'set' AND isfinite(c.rating)))
)
