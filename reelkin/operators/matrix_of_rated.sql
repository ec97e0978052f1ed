-- The co-occurrence matrix of the relation "rated".
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n
FROM rated a JOIN rated b ON a.user_id = b.user_id
GROUP BY ALL
