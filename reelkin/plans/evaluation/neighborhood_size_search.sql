WITH rated AS (FROM ({{usable_ratings}}) WHERE rated_at < TIMESTAMPTZ '2024-11-01 00:00:00+00'),
later AS (FROM ({{usable_ratings}}) WHERE rated_at >= TIMESTAMPTZ '2024-11-01 00:00:00+00'),
matrix AS ({{matrix_of_rated}}),
sizes AS (SELECT unnest([5, 20, 100]) AS n_neighbors),
scores AS (
  SELECT n_neighbors AS k, user_id, item_b AS item_id, sum(rounded) AS score
  FROM ({{terms_of_rated}}) JOIN sizes ON neighbor_rank <= n_neighbors GROUP BY ALL
), lists AS (
  SELECT * FROM scores ANTI JOIN rated USING (user_id, item_id)
  QUALIFY row_number() OVER (PARTITION BY k, user_id ORDER BY score DESC, item_id) <= 10
)
SELECT n_neighbors,
       (SELECT count(*) FROM ({{model_of_matrix}}) WHERE neighbor_rank <= n_neighbors) AS n_cells,
       (SELECT count(*) FROM lists WHERE k = n_neighbors) AS n_listed,
       (SELECT count(*) FROM lists SEMI JOIN later USING (user_id, item_id) WHERE k = n_neighbors) AS n_hits
FROM sizes
