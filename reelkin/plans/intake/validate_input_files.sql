WITH judged AS (
  SELECT 'rating_lines' AS source, *, line_id NOT IN (SELECT line_id FROM ({{parsed_ratings}})) AS bad FROM rating_lines
  UNION ALL SELECT 'request_lines', *, line_id NOT IN (SELECT line_id FROM ({{parsed_requests}})) FROM request_lines
  UNION ALL SELECT 'watch_lines', *, line_id NOT IN (SELECT line_id FROM ({{parsed_watched}})) FROM watch_lines
  UNION ALL SELECT 'title_lines', *, line_id NOT IN (SELECT line_id FROM ({{parsed_titles}})) FROM title_lines
  UNION ALL SELECT 'history_lines', *, line_id NOT IN (SELECT line_id FROM ({{unpack_histories}})) FROM history_lines
  UNION ALL SELECT 'matrix_lines', *, line_id NOT IN (SELECT line_id FROM ({{parsed_matrix}})) FROM matrix_lines
  UNION ALL SELECT 'score_lines', *, line_id NOT IN (SELECT line_id FROM ({{parsed_scores}})) FROM score_lines
)
SELECT source, file_name, count(*) AS n_lines, count(*) FILTER (bad) AS n_malformed,
       count(*) FILTER ({{trimmed_line}} = '') AS n_blank,
       min(line_id) FILTER (bad) AS first_bad_line_id, arg_min(line, line_id) FILTER (bad) AS first_bad_line
FROM judged
GROUP BY source, file_name
