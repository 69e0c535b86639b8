WITH keyed AS (
  SELECT id_config, source_name, source_url,
         lower(strip_accents(source_name)) AS n, lower(strip_accents(source_url)) AS u
  FROM source_registry
)
SELECT a.id_config, CASE WHEN a.source_name IS NULL OR a.source_url IS NULL THEN NULL ELSE min(b.id_config) END AS resolved_id
FROM keyed a LEFT JOIN keyed b ON a.n = b.n AND a.u = b.u
GROUP BY a.id_config, a.source_name, a.source_url
