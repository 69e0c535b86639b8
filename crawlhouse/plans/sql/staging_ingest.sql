{runfiles}
SELECT file_path, device_id, fetched_at, item_count, CAST(NULL AS VARCHAR) AS run_id FROM runs
WHERE ok AND is_array AND file_path NOT IN (SELECT file_path FROM crawl_staging WHERE file_path IS NOT NULL)
