WITH rated AS ({{distinct_ratings}}),
needed AS (SELECT greatest(5, count(DISTINCT user_id) / 200) FROM rated),
ones AS (SELECT * FROM rated QUALIFY count(*) OVER (PARTITION BY item_id) >= (FROM needed)),
twos AS (
  SELECT user_id, s.item_id || ',' || o.item_id AS item_ids, o.item_id AS last
  FROM ones s JOIN ones o USING (user_id) WHERE o.item_id > s.item_id
  QUALIFY count(*) OVER (PARTITION BY s.item_id, o.item_id) >= (FROM needed)
), threes AS (
  SELECT user_id, s.item_ids || ',' || o.item_id AS item_ids, o.item_id AS last
  FROM twos s JOIN ones o USING (user_id) WHERE o.item_id > s.last
  QUALIFY count(*) OVER (PARTITION BY s.item_ids, o.item_id) >= (FROM needed)
), fours AS (
  SELECT user_id, s.item_ids || ',' || o.item_id AS item_ids, o.item_id AS last
  FROM threes s JOIN ones o USING (user_id) WHERE o.item_id > s.last
  QUALIFY count(*) OVER (PARTITION BY s.item_ids, o.item_id) >= (FROM needed)
)
SELECT item_ids, len(string_split(item_ids, ','))::INT AS set_size, count(*) AS n_users
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY item_ids
