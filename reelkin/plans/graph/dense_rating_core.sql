WITH RECURSIVE peeled(user_id, item_id, user_degree, item_degree, settled) AS (
  SELECT user_id, item_id, 5::BIGINT, 5::BIGINT, false FROM ({{distinct_ratings}})
  UNION ALL
  SELECT *, min(least(user_degree, item_degree)) OVER () >= 5
  FROM (
    SELECT user_id, item_id, count(*) OVER (PARTITION BY user_id) AS user_degree,
           count(*) OVER (PARTITION BY item_id) AS item_degree
    FROM peeled WHERE NOT settled AND least(peeled.user_degree, peeled.item_degree) >= 5
  )
)
SELECT user_id, item_id, user_degree, item_degree FROM peeled WHERE settled
