WITH RECURSIVE rated AS ({{usable_ratings}}), watched AS ({{usable_viewings}}),
ranked AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS plain_rank
  FROM ({{unseen_scores}})
),
common AS MATERIALIZED ({{common_raters}}),
alike AS MATERIALIZED (
  SELECT pair.item_a, pair.item_b
  FROM common pair
  JOIN common a ON a.item_a = pair.item_a AND a.item_b = pair.item_a
  JOIN common b ON b.item_a = pair.item_b AND b.item_b = pair.item_b
  WHERE 5 * pair.n >= a.n + b.n - pair.n
),
-- The candidates that are still open for each place of a list; the first of them takes it.
pool(user_id, list_rank, item_id, plain_rank, score, taken) AS (
  SELECT user_id, 1, item_id, plain_rank, score, arg_min(item_id, plain_rank) OVER (PARTITION BY user_id) FROM ranked
  UNION ALL
  SELECT user_id, list_rank + 1, item_id, plain_rank, score, arg_min(item_id, plain_rank) OVER (PARTITION BY user_id)
  FROM pool ANTI JOIN alike ON item_a = taken AND item_b = item_id
  WHERE list_rank < 10
)
SELECT user_id, list_rank, item_id, plain_rank, score FROM pool WHERE item_id = taken
