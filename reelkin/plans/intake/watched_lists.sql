SELECT user_id, count(*) AS n_views, string_agg(item_id::VARCHAR, ',' ORDER BY item_id) AS item_ids
FROM ({{usable_viewings}})
GROUP BY user_id
