lambda field: TRY_CAST(regexp_extract(field, '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1) AS BIGINT)
