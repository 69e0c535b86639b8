day_snap AS (
  SELECT videoID, CAST(fetched_at AS DATE) AS date, CAST(strftime(fetched_at, '%Y%m%d') AS INTEGER) AS dateKey,
         arg_max_null(authorID, (fetched_at, stage_id)) AS authorID, arg_max_null(playCount, (fetched_at, stage_id)) AS playCount, arg_max_null(diggCount, (fetched_at, stage_id)) AS diggCount,
         arg_max_null(shareCount, (fetched_at, stage_id)) AS shareCount, arg_max_null(commentCount, (fetched_at, stage_id)) AS commentCount, arg_max_null(collectCount, (fetched_at, stage_id)) AS collectCount
  FROM snap GROUP BY videoID, CAST(fetched_at AS DATE), CAST(strftime(fetched_at, '%Y%m%d') AS INTEGER)
)
