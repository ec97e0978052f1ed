SELECT line_id, list_transform(fields, {{to_integer}})[1] AS user_id,
       list_transform(string_split(fields[2], ':'), {{to_integer}})[1] AS item_id,
       list_transform(string_split(fields[2], ':'), {{to_number}})[2] AS score
FROM (SELECT line_id, string_split({{trimmed_line}}, chr(9)) AS fields FROM score_lines)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(score)
