{snapshots}
SELECT 'run_log.id_config' AS child, id_config AS key_value, count(*) AS row_count FROM run_log
WHERE id_config IS NOT NULL AND id_config NOT IN (SELECT id_config FROM source_registry WHERE id_config IS NOT NULL)
GROUP BY id_config
UNION ALL
SELECT 'author_categories.author_id', author_id, count(*) FROM author_categories
WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT authorID FROM typed WHERE authorID IS NOT NULL)
GROUP BY author_id
