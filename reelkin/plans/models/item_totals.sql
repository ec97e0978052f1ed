SELECT item_id, n_ratings, n_raters, diagonal, total
FROM (
  SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters FROM ({{usable_ratings}}) GROUP BY ALL
) JOIN (
  SELECT item_a AS item_id, max(n) FILTER (item_a = item_b) AS diagonal, sum(n)::BIGINT AS total
  FROM ({{cooccurrence}}) GROUP BY item_a
) USING (item_id)
