WITH matrix AS ({{cooccurrence}})
SELECT item_a, item_b, n, total, n / total AS weight FROM ({{model_of_matrix}})
