{runfiles}
SELECT file_path, device_id, fetched_at, item_count FROM runs WHERE ok
