SELECT user_id, count(*) AS n_entries, sum(rating) AS rating_sum,
       string_agg(item_id::VARCHAR, ',' ORDER BY item_id) AS item_ids
FROM ({{parsed_ratings}})
GROUP BY user_id
