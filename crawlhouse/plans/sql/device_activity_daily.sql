{snapshots}
SELECT device_id, CAST(strftime(fetched_at, '%Y%m%d') AS INTEGER) AS dateKey, count(DISTINCT fetched_at) AS runs,
       count(DISTINCT (file_path, raw_json)) AS items, count(DISTINCT videoID) AS videos
FROM (SELECT c.device_id, c.fetched_at, c.file_path, c.raw_json, t.videoID
      FROM crawl_staging c LEFT JOIN (SELECT DISTINCT stage_id, videoID FROM typed) t USING (stage_id))
GROUP BY 1, 2
