SELECT file_path, count(DISTINCT raw_json) AS item_count, count(*) AS row_count,
       count(*) - count(DISTINCT raw_json) AS repeated_rows, min(stage_id) AS first_stage_id, max(stage_id) AS last_stage_id
FROM crawl_staging GROUP BY file_path HAVING count(*) > count(DISTINCT raw_json)
