WITH objs AS (
  SELECT fetched_at, TRY_CAST(raw_json AS JSON) AS j FROM crawl_staging
  WHERE json_type(TRY_CAST(raw_json AS JSON)) = 'OBJECT'
),
kv AS (SELECT fetched_at, j, unnest(json_keys(j)) AS key_name FROM objs),
total AS (SELECT count(*) AS n FROM objs)
SELECT key_name, count(*) AS rows_with_key,
       count(*) FILTER (WHERE json_type(j, '$."' || key_name || '"') = 'NULL') AS null_rows,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) / any_value(total.n) AS share
FROM kv, total GROUP BY key_name
