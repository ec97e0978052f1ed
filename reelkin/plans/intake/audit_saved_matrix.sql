WITH cells AS (SELECT item_a, item_b, sum(n) AS n, count(*) AS n_lines FROM ({{parsed_matrix}}) GROUP BY ALL),
facing AS (
  SELECT coalesce(r.item_a, c.item_b) AS item_id, coalesce(r.item_b, c.item_a) AS other,
         coalesce(r.n, 0) AS in_row, coalesce(c.n, 0) AS in_column, r.n_lines
  FROM cells r FULL JOIN cells c ON r.item_a = c.item_b AND r.item_b = c.item_a
)
SELECT item_id, sum(in_row)::BIGINT AS row_total, sum(in_column)::BIGINT AS column_total,
       coalesce(sum(in_row) FILTER (other = item_id), 0)::BIGINT AS diagonal,
       count(*) FILTER (n_lines > 1) AS n_repeated, count(*) FILTER (in_row <> in_column) AS n_unmirrored,
       diagonal > 0 AND n_repeated = 0 AND n_unmirrored = 0 AS sound
FROM facing
GROUP BY item_id
