SELECT user_id, item_id, count(*) AS n_viewings, min(watched_at) AS first_watched_at, max(watched_at) AS last_watched_at
FROM (SELECT DISTINCT user_id, item_id, watched_at FROM ({{usable_viewings}}))
GROUP BY ALL
