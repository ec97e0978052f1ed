WITH RECURSIVE rated AS ({{usable_ratings}}),
links AS MATERIALIZED (
  SELECT item_a, item_b, n / sum(n) OVER (PARTITION BY item_a) AS share
  FROM (
    FROM ({{matrix_of_rated}}) WHERE item_a <> item_b
    QUALIFY row_number() OVER (PARTITION BY item_a ORDER BY n DESC, item_b) <= 10
  )
), walk(step, user_id, item_id, mass) AS (
  SELECT DISTINCT 0, user_id, item_id, 1::DOUBLE FROM rated WHERE rating >= 4
  UNION ALL
  SELECT step + 1, user_id, item_b, sum(mass * share)
  FROM walk JOIN links ON item_a = item_id WHERE step < 3
  GROUP BY step, user_id, item_b
)
SELECT user_id, item_id, min(step) AS hops, sum(mass / pow(2, step - 1)) AS score
FROM walk ANTI JOIN rated USING (user_id, item_id)
GROUP BY user_id, item_id
