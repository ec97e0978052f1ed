WITH rated AS ({{distinct_ratings}})
{{matrix_of_rated}}
