WITH older AS (
  WITH rated AS (FROM ({{usable_ratings}}) WHERE received_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'),
  matrix AS ({{matrix_of_rated}})
  SELECT item_a, item_b, true AS was FROM ({{model_of_matrix}}) WHERE neighbor_rank <= 10
), newer AS (
  WITH matrix AS ({{cooccurrence}})
  SELECT item_a, item_b, true AS is_now FROM ({{model_of_matrix}}) WHERE neighbor_rank <= 10
)
SELECT item_a AS item_id, count(*) FILTER (was AND is_now) AS n_kept, count(*) FILTER (was IS NULL) AS n_gained,
       count(*) FILTER (is_now IS NULL) AS n_lost, 1 - n_kept / count(*) AS turnover
FROM older FULL JOIN newer USING (item_a, item_b)
GROUP BY item_a
