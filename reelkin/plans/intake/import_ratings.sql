SELECT 'csv' AS source, line_id, user_id IS NOT NULL AS accepted, user_id, item_id, rating
FROM rating_lines LEFT JOIN ({{parsed_ratings}}) USING (line_id)
UNION ALL
SELECT 'tsv', line_id, user_id IS NOT NULL, user_id, item_id, rating
FROM request_lines LEFT JOIN ({{parsed_requests}}) USING (line_id)
