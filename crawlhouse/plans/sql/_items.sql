items AS (
  SELECT file_path, raw_json, min(stage_id) AS stage_id, arg_min(device_id, stage_id) AS device_id,
         arg_min(fetched_at, stage_id) AS fetched_at, arg_min(run_id, stage_id) AS run_id
  FROM crawl_staging GROUP BY file_path, raw_json
)
