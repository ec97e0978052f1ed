SELECT item_a, item_b, coalesce(saved.n, 0) AS n_saved, coalesce(added.n, 0) AS n_added, n_saved + n_added AS n
FROM (SELECT item_a, item_b, sum(n)::BIGINT AS n FROM ({{parsed_matrix}}) GROUP BY ALL) saved
FULL JOIN ({{cooccurrence_job}}) added USING (item_a, item_b)
