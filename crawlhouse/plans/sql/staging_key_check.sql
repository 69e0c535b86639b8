WITH keys AS (
  SELECT 'crawl_staging' AS table_name, CAST(stage_id AS VARCHAR) AS key_value FROM crawl_staging
  UNION ALL SELECT 'feed_staging', CAST(feed_id AS VARCHAR) FROM feed_staging
  UNION ALL SELECT 'run_log', CAST(log_id AS VARCHAR) FROM run_log
  UNION ALL SELECT 'scraper_runs', run_id FROM scraper_runs
  UNION ALL SELECT 'source_registry', CAST(id_config AS VARCHAR) FROM source_registry
)
SELECT table_name, key_value, CASE WHEN key_value IS NULL THEN 'null' ELSE 'duplicate' END AS problem, count(*) AS row_count
FROM keys GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1
