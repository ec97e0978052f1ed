WITH rated AS ({{distinct_viewings}})
{{matrix_of_rated}}
