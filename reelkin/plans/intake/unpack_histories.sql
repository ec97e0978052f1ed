WITH packed AS (
  SELECT line_id, list_transform(fields, {{to_integer}})[1] AS user_id,
         string_split(rtrim(fields[2], ','), ',') AS entries
  FROM (SELECT line_id, string_split({{trimmed_line}}, chr(9)) AS fields FROM history_lines)
), unpacked AS (
  SELECT line_id, user_id, generate_subscripts(entries, 1) AS place, string_split(unnest(entries), ':') AS parts
  FROM packed
)
SELECT line_id, place::INT AS entry_number, user_id,
       list_transform(parts, {{to_integer}})[1] AS item_id, list_transform(parts, {{to_number}})[2] AS rating
FROM unpacked
WHERE user_id IS NOT NULL
QUALIFY bool_and(item_id IS NOT NULL AND coalesce(isfinite(rating), false)) OVER (PARTITION BY line_id)
