WITH rated AS ({{usable_ratings}}), watched AS ({{usable_viewings}}), matrix AS ({{matrix_of_rated}}),
reasons AS (
  SELECT best.user_id, best.item_id, score, item_a AS because_item_id, n, sum(rounded)::DOUBLE AS contribution
  FROM ({{unseen_top_ten}}) best
  JOIN ({{terms_of_rated}}) terms ON terms.user_id = best.user_id AND terms.item_b = best.item_id
  WHERE list_rank = 1
  GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY contribution DESC, because_item_id)::INT AS reason_rank,
       item_id, score, because_item_id, n, contribution
FROM reasons
QUALIFY reason_rank <= 3
