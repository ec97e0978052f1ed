SELECT item_a, item_b, n, (sum(n) OVER (PARTITION BY item_b))::BIGINT AS total FROM ({{cooccurrence}})
