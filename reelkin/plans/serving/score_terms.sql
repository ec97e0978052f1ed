WITH rated AS ({{parsed_requests}}), matrix AS ({{parsed_matrix}})
SELECT user_id, item_a, item_b, rating, n, total, count(*) AS copies, term, rounded::DOUBLE AS rounded_term
FROM ({{terms_of_rated}})
SEMI JOIN (SELECT user_id, item_id AS item_b FROM ({{parsed_scores}})) USING (user_id, item_b)
GROUP BY ALL
