WITH RECURSIVE links AS MATERIALIZED (
  SELECT item_a, item_b, CASE WHEN item_a = item_b THEN 0 ELSE n END AS weight FROM ({{common_raters}})
), spread(step, item_id, label) AS (
  SELECT 0, item_a, item_a FROM links WHERE item_a = item_b
  UNION ALL
  SELECT step + 1, item_b, first(label ORDER BY votes DESC, label)
  FROM (SELECT step, item_b, label, sum(weight) AS votes FROM spread JOIN links ON item_a = item_id GROUP BY ALL)
  WHERE step < 10
  GROUP BY step, item_b
)
SELECT item_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size FROM spread WHERE step = 10
