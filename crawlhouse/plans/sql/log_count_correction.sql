WITH {items},
staged AS (
  SELECT regexp_extract(file_path, '([^/]*)$', 1) AS file_name, count(*) AS n
  FROM items WHERE file_path IS NOT NULL GROUP BY 1
),
fixed AS (
  SELECT l.*, CASE WHEN l.status = 'SUCCESS' AND s.n IS NOT NULL THEN CAST(s.n AS INTEGER) ELSE l.total_record END AS new_total
  FROM run_log l LEFT JOIN staged s ON l.file_name = s.file_name
)
SELECT log_id, new_total AS total_record, COALESCE(created_at, TIMESTAMP '2026-01-01 00:00:00') AS created_at,
       CASE WHEN new_total IS DISTINCT FROM total_record THEN TIMESTAMP '2026-01-01 00:00:00' ELSE update_at END AS update_at
FROM fixed
