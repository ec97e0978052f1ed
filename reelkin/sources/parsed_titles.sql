SELECT line_id, list_transform(fields, {{to_integer}})[1] AS item_id,
       fields[2] AS title, array_to_string(fields[2:], ',') AS full_title
FROM (SELECT line_id, string_split({{trimmed_line}}, ',') AS fields FROM title_lines)
WHERE item_id IS NOT NULL AND replace(full_title, ',', '') <> ''
