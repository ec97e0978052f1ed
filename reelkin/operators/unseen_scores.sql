-- The scores of "rated" against its own model, without the pairs in "rated" or "watched".
WITH matrix AS ({{matrix_of_rated}})
SELECT * FROM ({{scores_of_rated}})
ANTI JOIN rated USING (user_id, item_id)
ANTI JOIN watched USING (user_id, item_id)
