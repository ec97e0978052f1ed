SELECT item_a, string_agg(item_b || ':' || n, ',' ORDER BY item_b, n) AS neighbors,
       count(*) AS n_entries, sum(n)::BIGINT AS total
FROM ({{parsed_matrix}})
GROUP BY item_a
