WITH RECURSIVE shares AS MATERIALIZED (
  SELECT item_a, item_b, n / sum(n) OVER (PARTITION BY item_a) AS share, count(DISTINCT item_a) OVER () AS n_items
  FROM ({{cooccurrence}})
), walk(step, item_id, centrality) AS (
  SELECT 0, item_a, 1 / n_items FROM shares WHERE item_a = item_b
  UNION ALL
  SELECT step + 1, item_b, 0.15 / n_items + 0.85 * sum(centrality * share)
  FROM walk JOIN shares ON item_a = item_id WHERE step < 20
  GROUP BY step, item_b, n_items
)
SELECT item_id, centrality FROM walk WHERE step = 20
