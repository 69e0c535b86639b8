{snapshots}
SELECT max(stage_id) AS interactionID, videoID, arg_max_null(authorID, stage_id) AS authorID,
       CAST(strftime(fetched_at, '%Y%m%d') AS INTEGER) AS dateKey,
       arg_max_null(diggCount, stage_id) AS diggCount, arg_max_null(shareCount, stage_id) AS shareCount,
       arg_max_null(playCount, stage_id) AS playCount, arg_max_null(commentCount, stage_id) AS commentCount,
       arg_max_null(collectCount, stage_id) AS collectCount, fetched_at AS createdAt
FROM snap GROUP BY videoID, device_id, fetched_at
