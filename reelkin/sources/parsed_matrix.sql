SELECT line_id, list_transform(string_split(fields[1], ':'), {{to_integer}})[1] AS item_a,
       list_transform(string_split(fields[1], ':'), {{to_integer}})[2] AS item_b,
       list_transform(fields, {{to_integer}})[2] AS n
FROM (SELECT line_id, string_split({{trimmed_line}}, chr(9)) AS fields FROM matrix_lines)
WHERE item_a IS NOT NULL AND item_b IS NOT NULL AND n IS NOT NULL
