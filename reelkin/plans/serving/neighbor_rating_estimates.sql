WITH rated AS ({{usable_ratings}}), matrix AS ({{matrix_of_rated}}),
wanted AS (SELECT * FROM ({{distinct_viewings}}) ANTI JOIN rated USING (user_id, item_id))
SELECT wanted.user_id, wanted.item_id, coalesce(sum(n), 0)::BIGINT AS support, sum(rating * n) / sum(n) AS estimate
FROM wanted
LEFT JOIN rated ON rated.user_id = wanted.user_id
LEFT JOIN matrix ON item_a = rated.item_id AND item_b = wanted.item_id
GROUP BY wanted.user_id, wanted.item_id
