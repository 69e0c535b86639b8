{runfiles},
base AS (SELECT COALESCE(max(log_id), 0) AS b FROM run_log),
src AS (SELECT min(id_config) AS id FROM source_registry
        WHERE lower(strip_accents(source_name)) = 'shortvid' AND lower(strip_accents(source_url)) = 'https://www.shortvid.example')
SELECT CAST(base.b + row_number() OVER (ORDER BY fetched_at, file_path) AS BIGINT) AS log_id, src.id AS id_config, file_path,
       seg AS file_name, CASE WHEN is_array THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       TIMESTAMP '2026-01-01 00:00:00' AS extract_time,
       CAST(CASE WHEN is_array THEN item_count ELSE 0 END AS INTEGER) AS total_record,
       CASE WHEN is_array THEN NULL ELSE 'body is not a JSON array (truncated or corrupt)' END AS error_message,
       TIMESTAMP '2026-01-01 00:00:00' AS created_at, TIMESTAMP '2026-01-01 00:00:00' AS update_at
FROM runs, base, src WHERE ok
