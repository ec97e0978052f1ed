SELECT item_a AS item_id, row_number() OVER (PARTITION BY item_a ORDER BY n DESC, item_b)::INT AS list_rank,
       item_b AS other_item_id, title AS other_title, n AS n_viewers
FROM ({{common_viewers}}) LEFT JOIN titles ON titles.item_id = item_b
WHERE item_a <> item_b
QUALIFY list_rank <= 10
