WITH cells AS ({{common_viewers}}), viewers AS (SELECT item_a AS item_id, n AS v FROM cells WHERE item_a = item_b),
population AS (SELECT count(DISTINCT user_id) AS n_users FROM ({{usable_viewings}}))
SELECT item_a, item_b, n AS n_viewers, n / a.v AS confidence, n * (SELECT n_users FROM population) / (a.v * b.v) AS lift
FROM cells JOIN viewers a ON a.item_id = item_a JOIN viewers b ON b.item_id = item_b
WHERE item_a <> item_b AND n >= 5 AND 2 * n >= a.v AND n * (SELECT n_users FROM population) > a.v * b.v
