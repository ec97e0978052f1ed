WITH RECURSIVE pairs AS ({{distinct_ratings}}),
-- The pairs of the users that are not yet reached before each pick, and the item that is picked.
unreached(pick_number, user_id, item_id, picked) AS (
  SELECT 0, user_id, item_id, NULL::BIGINT FROM pairs
  UNION ALL
  SELECT pick_number + 1, user_id, item_id, first_value(item_id) OVER (ORDER BY n DESC, item_id)
  FROM (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n
    FROM (FROM unreached QUALIFY bool_or(item_id = picked) OVER (PARTITION BY user_id) IS NOT TRUE)
  )
  WHERE pick_number < 20
),
picks AS (SELECT pick_number, item_id, count(*) AS n_new FROM unreached WHERE item_id = picked GROUP BY ALL)
SELECT pick_number, item_id, title, n_raters, n_new, sum(n_new) OVER (ORDER BY pick_number)::BIGINT AS n_reached,
       n_reached / (SELECT count(DISTINCT user_id) FROM pairs) AS reached_share
FROM picks
JOIN (SELECT item_id, count(*) AS n_raters FROM pairs GROUP BY item_id) USING (item_id)
LEFT JOIN titles USING (item_id)
