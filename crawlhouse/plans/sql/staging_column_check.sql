WITH p AS (SELECT *, TRY_CAST(raw_json AS JSON) AS j FROM crawl_staging),
r AS (
  SELECT stage_id, list_filter([
    CASE WHEN length(device_id) > 128 THEN 'device_id_too_long' END,
    CASE WHEN length(run_id) > 255 THEN 'run_id_too_long' END,
    CASE WHEN length(file_path) > 1024 THEN 'file_path_too_long' END,
    CASE WHEN raw_json IS NOT NULL AND j IS NULL THEN 'raw_json_invalid' END,
    CASE WHEN length(json_extract_string(j, '$.authorMeta.name')) > 255 THEN 'author_name_too_long' END,
    CASE WHEN json_type(j, '$.diggCount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND (CAST(json_extract(j, '$.diggCount') AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647) THEN 'digg_out_of_range' END,
    CASE WHEN json_type(j, '$.shareCount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND (CAST(json_extract(j, '$.shareCount') AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647) THEN 'share_out_of_range' END,
    CASE WHEN json_type(j, '$.commentCount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND (CAST(json_extract(j, '$.commentCount') AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647) THEN 'comment_out_of_range' END,
    CASE WHEN json_type(j, '$.collectCount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND (CAST(json_extract(j, '$.collectCount') AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647) THEN 'collect_out_of_range' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM p
)
SELECT stage_id, reasons FROM r WHERE len(reasons) > 0
