-- DuckDB spells ratings like the library from 0.001 up to ten million.
SELECT user_id, count(*) AS n_entries, string_agg(item_id || ':' || rating, ',' ORDER BY item_id, rating) AS history
FROM rated
GROUP BY user_id
