SELECT user_id, item_id, title, score
FROM ({{score_users}})
ANTI JOIN watch_log USING (user_id, item_id)
LEFT JOIN titles USING (item_id)
