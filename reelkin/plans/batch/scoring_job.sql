WITH rated AS ({{parsed_requests}}), matrix AS ({{parsed_matrix}})
{{scores_of_rated}}
