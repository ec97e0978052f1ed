WITH lengths AS (SELECT user_id, count(*) AS k FROM ({{usable_ratings}}) GROUP BY user_id)
SELECT pow(2, floor(log2(k + 0.5)))::BIGINT AS band, count(*) AS n_users, sum(k)::BIGINT AS n_ratings,
       sum(k * k)::BIGINT AS n_pairs, sum(k * k) / (SELECT sum(k * k) FROM lengths) AS pair_share,
       max(k) AS longest, first(user_id ORDER BY k DESC, user_id) AS heaviest_user_id
FROM lengths
GROUP BY band
