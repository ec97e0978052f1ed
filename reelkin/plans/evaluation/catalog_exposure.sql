WITH rated AS ({{usable_ratings}}), watched AS ({{usable_viewings}}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS place FROM ({{unseen_scores}})
)
SELECT item_id, item_id IN (SELECT item_id FROM titles) AS in_catalog,
       (SELECT count(DISTINCT user_id) FROM rated WHERE rated.item_id = items.item_id) AS n_raters,
       count(place) AS n_candidate_users,
       count(*) FILTER (place <= 10) AS n_lists, count(*) FILTER (place = 1) AS n_first
FROM (SELECT item_id FROM titles UNION SELECT item_id FROM rated) items LEFT JOIN ranked USING (item_id)
GROUP BY item_id
