WITH rated AS ({{usable_ratings}}), matrix AS ({{matrix_of_rated}})
{{scores_of_rated}}
