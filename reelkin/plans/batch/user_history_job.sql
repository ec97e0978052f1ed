WITH rated AS ({{parsed_ratings}})
{{histories_of_rated}}
