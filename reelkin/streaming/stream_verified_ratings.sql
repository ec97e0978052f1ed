SELECT r.user_id, r.item_id, r.rated_at, max(w.watched_at) AS watched_at, count(w.watched_at) > 0 AS verified
FROM ({{usable_ratings}}) r
LEFT JOIN watch_log w ON w.user_id = r.user_id AND w.item_id = r.item_id
  AND epoch_us(r.rated_at) - epoch_us(w.watched_at) BETWEEN 0 AND 86400000000
WHERE r.rated_at IS NOT NULL
GROUP BY r.user_id, r.item_id, r.rated_at
