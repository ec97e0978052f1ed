-- Every term that the relation "rated" gets from the relation "matrix".
SELECT user_id, item_a, item_b, rating, n, total, neighbor_rank, rating * n / total AS term,
       printf('%.2f', rating * n / total)::DECIMAL(18, 2) AS rounded
FROM rated JOIN ({{model_of_matrix}}) ON item_id = item_a
