WITH rated AS ({{usable_ratings}})
{{matrix_of_rated}}
