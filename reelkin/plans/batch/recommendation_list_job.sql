SELECT user_id, item_id, title, score
FROM ({{parsed_scores}})
ANTI JOIN ({{parsed_watched}}) USING (user_id, item_id)
LEFT JOIN ({{latest_titles}}) USING (item_id)
