WITH rated AS (FROM ({{usable_ratings}}) WHERE received_at < TIMESTAMPTZ '2024-12-01 00:00:00+00')
SELECT item_a, item_b, coalesce(older.n, 0) AS n_before, whole.n
FROM ({{cooccurrence}}) whole LEFT JOIN ({{matrix_of_rated}}) older USING (item_a, item_b)
