WITH keyed AS (
  SELECT id_config, is_active,
         CASE WHEN source_name IS NULL OR source_url IS NULL THEN CAST(id_config AS VARCHAR)
              ELSE lower(strip_accents(source_name)) || chr(0) || lower(strip_accents(source_url)) END AS g,
         source_name IS NULL OR source_url IS NULL AS solo
  FROM source_registry
)
SELECT min(id_config) AS canonical_id, list_sort(list(id_config)) AS member_ids, bool_or(is_active) AS any_active
FROM keyed GROUP BY g, solo
