SELECT user_id, item_b AS item_id, sum(rounded)::DOUBLE AS score FROM ({{terms_of_rated}}) GROUP BY ALL
