SELECT DISTINCT user_id, item_id FROM ({{usable_viewings}})
