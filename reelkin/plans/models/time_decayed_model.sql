WITH rated AS ({{usable_ratings}}), ages AS (
  SELECT user_id, item_id,
         (SELECT max(epoch_us(received_at)) FROM rated) - max(epoch_us(least(rated_at, received_at))) AS age
  FROM rated GROUP BY user_id, item_id
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_raters,
       sum(pow(0.5, (a.age + b.age) / (90 * 86400e6))) AS strength
FROM ages a JOIN ages b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id
