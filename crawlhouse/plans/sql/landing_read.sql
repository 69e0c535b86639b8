{runfiles},
matching AS (SELECT * FROM runs WHERE regexp_full_match(seg, '[^/]*[.]json')),
elems AS (
  SELECT file_path, CAST(generate_subscripts(CAST(body AS JSON[]), 1) - 1 AS INTEGER) AS pos,
         unnest(CAST(body AS JSON[]))::VARCHAR AS item, true AS parsed
  FROM matching WHERE is_array AND json_array_length(body) > 0
)
SELECT * FROM elems
UNION ALL
SELECT file_path, NULL, NULL, is_array FROM matching WHERE NOT is_array OR json_array_length(body) = 0
