WITH rated AS ({{current_ratings}}), watched AS (FROM rated)
{{unseen_top_ten}}
