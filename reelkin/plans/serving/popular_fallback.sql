WITH rated AS ({{usable_ratings}}), watched AS ({{usable_viewings}}), scores AS ({{unseen_scores}}),
served AS (SELECT user_id FROM rated UNION SELECT user_id FROM watch_log WHERE user_id IS NOT NULL),
chart AS (SELECT item_id, count(DISTINCT user_id) AS n_viewers FROM watched GROUP BY item_id),
offers AS (
  SELECT user_id, item_id, 'model' AS origin, score, NULL AS n_viewers FROM scores
  UNION ALL
  SELECT user_id, item_id, 'popular', NULL, n_viewers
  FROM (FROM served, chart)
  ANTI JOIN scores USING (user_id, item_id)
  ANTI JOIN rated USING (user_id, item_id)
  ANTI JOIN watched USING (user_id, item_id)
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY origin, score DESC, n_viewers DESC, item_id)::INT AS list_rank,
       item_id, origin, score
FROM offers
QUALIFY list_rank <= 10
