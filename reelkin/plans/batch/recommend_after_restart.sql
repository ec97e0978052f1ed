WITH rated AS ({{parsed_ratings}}), matrix AS ({{matrix_of_rated}})
SELECT user_id, item_id, title, score
FROM ({{scores_of_rated}})
ANTI JOIN rated USING (user_id, item_id)
LEFT JOIN ({{latest_titles}}) USING (item_id)
