SELECT feed_id, device_id, fetched_at, file_path FROM feed_staging WHERE processed = false
