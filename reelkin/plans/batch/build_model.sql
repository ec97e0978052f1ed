WITH rated AS ({{parsed_ratings}})
{{matrix_of_rated}}
