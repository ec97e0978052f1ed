WITH rated AS ({{usable_ratings}}), matrix AS ({{matrix_of_rated}}),
scores AS (
  SELECT user_id, item_b AS item_id, sum(rounded)::DOUBLE AS score
  FROM ({{terms_of_rated}}) WHERE neighbor_rank <= 50 GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS list_rank, item_id, score
FROM scores ANTI JOIN rated USING (user_id, item_id)
QUALIFY list_rank <= 10
