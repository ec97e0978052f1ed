SELECT row_number() OVER (ORDER BY item_a || ':' || item_b) AS line_number,
       item_a || ':' || item_b || chr(9) || n AS line
FROM ({{cooccurrence}})
