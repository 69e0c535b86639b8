WITH {items},
logged AS (
  SELECT file_name, count(*) AS log_rows, arg_max(total_record, log_id) AS logged_count
  FROM run_log WHERE status = 'SUCCESS' AND file_name IS NOT NULL GROUP BY file_name
),
staged AS (
  SELECT regexp_extract(file_path, '([^/]*)$', 1) AS file_name, count(*) AS staged_count
  FROM items WHERE file_path IS NOT NULL GROUP BY 1
)
SELECT COALESCE(l.file_name, s.file_name) AS file_name, COALESCE(l.log_rows, 0) AS log_rows,
       CAST(l.logged_count AS INTEGER) AS logged_count, s.staged_count,
       CASE WHEN s.staged_count IS NULL THEN 'not_staged' WHEN COALESCE(l.log_rows, 0) = 0 THEN 'not_logged'
            WHEN l.logged_count = s.staged_count THEN 'match' ELSE 'count_mismatch' END AS result
FROM logged l FULL OUTER JOIN staged s ON l.file_name = s.file_name
