{snapshots}
SELECT t.stage_id, t.videoID AS video_id, t.authorID AS author_id, t.createTime AS create_time,
       t.playCount AS play_count, t.diggCount AS digg_count, t.duration,
       t.hashtagNames AS hashtags, json_extract_string(TRY_CAST(t.raw_json AS JSON), '$.error') AS error
FROM typed t
