WITH offers AS (SELECT user_id, item_id, max(score) AS score FROM ({{parsed_scores}}) GROUP BY ALL),
watched AS (SELECT DISTINCT user_id, item_id, true AS retired FROM ({{parsed_watched}}))
SELECT user_id, count(retired) AS n_retired, count(*) - count(retired) AS n_left,
       first(item_id ORDER BY score DESC, item_id) FILTER (retired IS NULL) AS next_item_id,
       max(score) FILTER (retired IS NULL) AS next_score
FROM offers LEFT JOIN watched USING (user_id, item_id)
GROUP BY user_id
