WITH rated AS ({{usable_ratings}})
{{histories_of_rated}}
