WITH rated AS ({{usable_ratings}}), watched AS ({{usable_viewings}})
SELECT user_id, list_rank, item_id, title, score FROM ({{unseen_top_ten}}) LEFT JOIN titles USING (item_id)
