SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS list_rank, item_id, score
FROM ({{unseen_scores}})
QUALIFY list_rank <= 10
