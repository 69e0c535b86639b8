WITH items AS (
  SELECT file_path, raw_json, min(stage_id) AS stage_id, arg_min(device_id, stage_id) AS device_id,
         arg_min(fetched_at, stage_id) AS fetched_at
  FROM crawl_staging GROUP BY file_path, raw_json
)
SELECT device_id || '_run_' || strftime(fetched_at, '%d%m%YT%H%M%S') || 'Z.json' AS file_name,
       CAST(count(*) AS INTEGER) AS item_count,
       '[' || string_agg(raw_json, ',' ORDER BY stage_id) || ']' AS body
FROM items GROUP BY device_id, fetched_at
