WITH gaps AS (
  SELECT *, epoch_us(watched_at) - lag(epoch_us(watched_at)) OVER (PARTITION BY user_id ORDER BY watched_at) AS gap
  FROM ({{usable_viewings}}) WHERE watched_at IS NOT NULL
), sittings AS (
  SELECT DISTINCT user_id, item_id,
         count(*) FILTER (gap > 10800000000) OVER (PARTITION BY user_id ORDER BY watched_at) AS sitting
  FROM gaps
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_sessions, count(DISTINCT user_id) AS n_users
FROM sittings a JOIN sittings b USING (user_id, sitting)
WHERE a.item_id < b.item_id
GROUP BY ALL
