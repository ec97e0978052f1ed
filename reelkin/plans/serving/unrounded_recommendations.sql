WITH rated AS ({{usable_ratings}}), matrix AS ({{matrix_of_rated}})
SELECT user_id, item_id, title, score
FROM (SELECT user_id, item_b AS item_id, sum(rating * n) / max(total) AS score FROM ({{terms_of_rated}}) GROUP BY ALL)
ANTI JOIN rated USING (user_id, item_id)
LEFT JOIN titles USING (item_id)
