WITH rated AS (SELECT line_id AS user_id, item_id FROM ({{unpack_histories}}))
{{matrix_of_rated}}
