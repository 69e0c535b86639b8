fresh AS (
  SELECT * FROM runs WHERE ok AND is_array
    AND file_path NOT IN (SELECT file_path FROM crawl_staging WHERE file_path IS NOT NULL)
),
offs AS (
  SELECT file_path, COALESCE(sum(item_count) OVER (ORDER BY fetched_at, file_path
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM fresh
),
base AS (SELECT COALESCE(max(stage_id), 0) AS b FROM crawl_staging),
elems AS (
  SELECT file_path, device_id, fetched_at, CAST(generate_subscripts(CAST(body AS JSON[]), 1) - 1 AS INTEGER) AS pos,
         unnest(CAST(body AS JSON[]))::VARCHAR AS raw_json
  FROM fresh WHERE item_count > 0
)
