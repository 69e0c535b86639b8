WITH runs AS (
  SELECT string_split(file_path, '/')[-1] AS file_name, max(fetched_at) AS extract_time,
         count(DISTINCT (file_path, raw_json)) AS total_record
  FROM crawl_staging WHERE file_path IS NOT NULL GROUP BY 1
), source AS (
  SELECT coalesce(min(id_config) FILTER (lower(strip_accents(source_name)) = 'shortvid'
                                         AND lower(strip_accents(source_url)) = 'https://www.shortvid.example'),
                  coalesce(max(id_config), 0) + 1) AS id_config
  FROM source_registry
)
SELECT (SELECT coalesce(max(log_id), 0) FROM run_log) + row_number() OVER (ORDER BY extract_time, file_name) AS log_id,
       id_config, file_name, 'SUCCESS' AS status, extract_time, total_record, CAST(NULL AS VARCHAR) AS error_message,
       TIMESTAMP '2026-01-01' AS created_at, TIMESTAMP '2026-01-01' AS update_at
FROM runs, source
WHERE NOT EXISTS (SELECT 1 FROM run_log l WHERE l.status = 'SUCCESS' AND l.file_name = runs.file_name)
