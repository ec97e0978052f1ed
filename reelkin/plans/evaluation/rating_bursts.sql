WITH opinions AS (
  SELECT item_id, make_timestamp(epoch_us(rated_at))::DATE AS day, user_id, avg(rating) AS rating
  FROM ({{usable_ratings}}) WHERE rated_at IS NOT NULL GROUP BY ALL
), daily AS (SELECT item_id, day, count(*) AS n_raters, avg(rating) AS mean_rating FROM opinions GROUP BY ALL)
SELECT daily.item_id, daily.day, n_raters, count(rating) / 28 AS usual_raters, mean_rating, avg(rating) AS usual_rating
FROM daily LEFT JOIN opinions ON opinions.item_id = daily.item_id AND daily.day - opinions.day BETWEEN 1 AND 28
WHERE n_raters >= 3
GROUP BY daily.item_id, daily.day, n_raters, mean_rating
HAVING n_raters * 28 >= 5 * count(rating)
