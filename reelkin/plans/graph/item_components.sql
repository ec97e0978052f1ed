WITH RECURSIVE cells AS ({{common_raters}}),
reach(item_id, component_id) USING KEY (item_id) AS (
  SELECT item_a, item_a FROM cells WHERE item_a = item_b
  UNION ALL
  SELECT item_b, min(source.component_id)
  FROM reach source JOIN cells ON item_a = source.item_id JOIN recurring.reach target ON target.item_id = item_b
  WHERE n >= 2 AND source.component_id < target.component_id
  GROUP BY item_b
)
SELECT item_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM reach
