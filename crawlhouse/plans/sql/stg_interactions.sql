{snapshots}
SELECT min(stage_id) AS interactionID, videoID, arg_max_null(diggCount, (fetched_at, stage_id)) AS DiggCount, arg_max_null(playCount, (fetched_at, stage_id)) AS PlayCount,
       arg_max_null(shareCount, (fetched_at, stage_id)) AS ShareCount, arg_max_null(commentCount, (fetched_at, stage_id)) AS CommentCount, arg_max_null(collectCount, (fetched_at, stage_id)) AS CollectCount
FROM snap GROUP BY videoID
