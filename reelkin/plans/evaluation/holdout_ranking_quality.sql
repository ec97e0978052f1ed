WITH rated AS (FROM ({{usable_ratings}}) WHERE rated_at < TIMESTAMPTZ '2024-11-01 00:00:00+00'),
watched AS (FROM rated),
targets AS (
  SELECT user_id, item_id FROM ({{usable_ratings}})
  WHERE rated_at >= TIMESTAMPTZ '2024-11-01 00:00:00+00' AND user_id IN (SELECT user_id FROM rated)
  EXCEPT SELECT user_id, item_id FROM rated
), hits AS (
  SELECT user_id, count(*) AS n_targets, count(list_rank) AS n_hits, coalesce(sum(1 / log2(list_rank + 1)), 0) AS gain
  FROM targets LEFT JOIN ({{unseen_top_ten}}) USING (user_id, item_id)
  GROUP BY user_id
)
SELECT user_id, n_targets, n_hits, n_hits / n_targets AS recall,
       gain / list_sum(list_transform(range(least(10, n_targets)), lambda place: 1 / log2(place + 2))) AS ndcg
FROM hits
