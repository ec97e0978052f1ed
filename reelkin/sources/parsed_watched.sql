SELECT line_id, ids[1] AS user_id, ids[2] AS item_id
FROM (SELECT line_id, list_transform(string_split({{trimmed_line}}, ','), {{to_integer}}) AS ids FROM watch_lines)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL
