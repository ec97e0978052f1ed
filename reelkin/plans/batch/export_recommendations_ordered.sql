SELECT row_number() OVER (ORDER BY user_id, item_id, score) AS line_number,
       user_id, coalesce(title, 'null') AS label, score
FROM ({{recommendation_list_job}})
