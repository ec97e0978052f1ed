SELECT item_id, coalesce(incoming.title, stored.title) AS title, stored.title AS old_title,
       CASE WHEN stored.item_id IS NULL THEN 'inserted'
            WHEN incoming.item_id IS NULL THEN 'kept'
            WHEN incoming.title = stored.title THEN 'same'
            ELSE 'updated' END AS outcome
FROM titles stored FULL JOIN ({{latest_titles}}) incoming USING (item_id)
