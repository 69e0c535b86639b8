WITH files AS (
  SELECT file_path, min(device_id) AS device_id, min(fetched_at) AS fetched_at, min(stage_id) AS first_stage_id
  FROM crawl_staging WHERE file_path IS NOT NULL GROUP BY file_path
)
SELECT f.file_path, f.device_id, f.fetched_at, f.first_stage_id, count(*) AS newer_files_before
FROM files f JOIN files g ON f.device_id = g.device_id AND g.fetched_at > f.fetched_at AND g.first_stage_id < f.first_stage_id
GROUP BY ALL
