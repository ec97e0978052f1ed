SELECT line_id, list_transform(fields, {{to_integer}})[1] AS user_id,
       list_transform(fields, {{to_integer}})[2] AS item_id, list_transform(fields, {{to_number}})[3] AS rating
FROM (SELECT line_id, string_split({{trimmed_line}}, ',') AS fields FROM rating_lines)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
