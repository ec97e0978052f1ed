WITH means AS (SELECT user_id, item_id, avg(rating) AS v FROM ({{usable_ratings}}) GROUP BY ALL),
vectors AS (SELECT *, sqrt(sum(v * v) OVER (PARTITION BY item_id)) AS length FROM means)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_raters,
       sum(a.v * b.v) / nullif(max(a.length) * max(b.length), 0) AS cosine
FROM vectors a JOIN vectors b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id
HAVING count(*) >= 3
