WITH matrix AS ({{build_model}}), rated AS ({{parsed_requests}})
SELECT user_id, item_id, title, score
FROM ({{scores_of_rated}})
ANTI JOIN ({{parsed_watched}}) USING (user_id, item_id)
LEFT JOIN ({{latest_titles}}) USING (item_id)
