WITH steps AS (
  SELECT user_id, item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY watched_at, item_id) AS next_item_id
  FROM (SELECT DISTINCT user_id, item_id, watched_at FROM ({{usable_viewings}}) WHERE watched_at IS NOT NULL)
), counts AS (
  SELECT item_id, next_item_id, count(DISTINCT user_id) AS n_viewers
  FROM steps WHERE item_id <> next_item_id GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY n_viewers DESC, next_item_id)::INT AS list_rank,
       next_item_id, n_viewers
FROM counts
QUALIFY list_rank <= 10
