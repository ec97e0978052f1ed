WITH weekly AS (
  SELECT date_trunc('week', make_timestamp(epoch_us(watched_at)))::DATE AS week_start, item_id,
         count(DISTINCT user_id) AS n_viewers
  FROM ({{usable_viewings}}) WHERE watched_at IS NOT NULL GROUP BY ALL
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY n_viewers DESC, item_id)::INT AS list_rank,
       item_id, title, n_viewers
FROM weekly LEFT JOIN titles USING (item_id)
QUALIFY list_rank <= 20
