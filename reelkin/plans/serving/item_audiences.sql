WITH rated AS ({{usable_ratings}}), watched AS ({{usable_viewings}})
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS audience_rank,
       user_id, score
FROM ({{unseen_scores}})
QUALIFY audience_rank <= 20
