-- The relation "matrix" with each candidate's row total, and each cell's rank among its row's other items.
SELECT item_a, item_b, n, total,
       CASE WHEN item_a <> item_b
            THEN row_number() OVER (PARTITION BY item_a, item_a = item_b ORDER BY n DESC, item_b) END AS neighbor_rank
FROM matrix JOIN (SELECT item_a AS item_b, sum(n)::BIGINT AS total FROM matrix GROUP BY item_a) USING (item_b)
WHERE total <> 0
