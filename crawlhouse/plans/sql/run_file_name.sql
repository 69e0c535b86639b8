SELECT device_id, fetched_at, file_path,
       device_id || '_run_' || strftime(fetched_at, '%d%m%YT%H%M%S') || 'Z.json' AS file_name,
       CASE WHEN file_path IS NULL THEN NULL
            ELSE regexp_extract(file_path, '([^/]*)$', 1) = device_id || '_run_' || strftime(fetched_at, '%d%m%YT%H%M%S') || 'Z.json' END AS matches
FROM (SELECT DISTINCT device_id, fetched_at, file_path FROM crawl_staging)
