WITH cells AS ({{parsed_matrix}}), scores AS ({{parsed_scores}})
SELECT 'no_matrix_row' AS problem, item_id AS missing_id, count(*) AS n_lines
FROM ({{parsed_requests}}) WHERE item_id NOT IN (SELECT item_a FROM cells) GROUP BY ALL
UNION ALL
SELECT 'no_total', item_b, count(*) FROM cells WHERE item_b NOT IN (SELECT item_a FROM cells) GROUP BY ALL
UNION ALL
SELECT 'no_watch_history', user_id, count(*) FROM scores ANTI JOIN ({{parsed_watched}}) USING (user_id) GROUP BY ALL
UNION ALL
SELECT 'no_title', item_id, count(*) FROM scores ANTI JOIN ({{parsed_titles}}) USING (item_id) GROUP BY ALL
