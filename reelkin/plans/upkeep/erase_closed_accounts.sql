WITH rated AS (FROM ({{usable_ratings}}) ANTI JOIN (FROM rating_changes WHERE change_kind = 'close') USING (user_id))
SELECT item_a, item_b, whole.n AS n_before, coalesce(remaining.n, 0) AS n
FROM ({{cooccurrence}}) whole LEFT JOIN ({{matrix_of_rated}}) remaining USING (item_a, item_b)
WHERE whole.n IS DISTINCT FROM remaining.n
