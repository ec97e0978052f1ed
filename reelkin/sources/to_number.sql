lambda field: TRY_CAST(
  regexp_extract(field, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$', 1) AS DOUBLE
)
