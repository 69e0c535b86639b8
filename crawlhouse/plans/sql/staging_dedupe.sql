SELECT stage_id, device_id, fetched_at, run_id, raw_json, file_path, processed FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path, raw_json ORDER BY stage_id) AS rn FROM crawl_staging)
WHERE rn = 1
