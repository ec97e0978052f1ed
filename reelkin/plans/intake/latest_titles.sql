SELECT item_id, arg_max(title, line_id) AS title, arg_max(full_title, line_id) AS full_title, count(*) AS n_lines
FROM ({{parsed_titles}})
GROUP BY item_id
