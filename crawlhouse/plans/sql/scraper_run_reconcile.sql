WITH staged AS (
  SELECT run_id, count(DISTINCT (file_path, raw_json)) AS staged_count
  FROM crawl_staging WHERE run_id IS NOT NULL GROUP BY run_id
)
SELECT COALESCE(r.run_id, s.run_id) AS run_id, r.status AS scraper_status, r.item_count AS reported_count,
       COALESCE(s.staged_count, 0) AS staged_count,
       CASE WHEN r.run_id IS NULL THEN 'unknown_run' WHEN r.item_count = COALESCE(s.staged_count, 0) THEN 'match'
            WHEN COALESCE(s.staged_count, 0) = 0 THEN 'not_staged' ELSE 'mismatch' END AS result
FROM scraper_runs r FULL OUTER JOIN staged s ON r.run_id = s.run_id
