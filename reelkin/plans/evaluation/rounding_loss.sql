WITH rated AS ({{usable_ratings}}), matrix AS ({{matrix_of_rated}}),
terms AS (SELECT *, sum(rounded) OVER (PARTITION BY user_id, item_b) AS score FROM ({{terms_of_rated}}))
SELECT item_b AS item_id, count(*) AS n_terms, count(*) FILTER (term <> 0 AND rounded = 0) AS n_erased,
       count(DISTINCT user_id) AS n_scores, count(DISTINCT user_id) FILTER (score = 0) AS n_zero_scores,
       sum(rounded)::DOUBLE AS rounded_sum, sum(term) AS unrounded_sum
FROM terms
GROUP BY item_b
