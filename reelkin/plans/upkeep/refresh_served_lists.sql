WITH old_lists(user_id, old_rank, item_id, old_score) AS (
  WITH rated AS (FROM ({{usable_ratings}}) WHERE received_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'),
  watched AS (FROM ({{usable_viewings}}) WHERE received_at < TIMESTAMPTZ '2024-12-01 00:00:00+00')
  {{unseen_top_ten}}
), new_lists(user_id, new_rank, item_id, title, new_score) AS ({{top_recommendations}})
SELECT user_id, item_id,
       CASE WHEN old_rank IS NULL THEN 'inserted' WHEN new_rank IS NULL THEN 'deleted' ELSE 'updated' END AS outcome,
       old_rank, new_rank, old_score, new_score
FROM old_lists FULL JOIN new_lists USING (user_id, item_id)
WHERE old_rank IS DISTINCT FROM new_rank OR old_score IS DISTINCT FROM new_score
