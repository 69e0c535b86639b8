latest AS (
  SELECT videoID, arg_max_null(authorID, (fetched_at, stage_id)) AS authorID, arg_max_null(playCount, (fetched_at, stage_id)) AS playCount, arg_max_null(diggCount, (fetched_at, stage_id)) AS diggCount,
         arg_max_null(shareCount, (fetched_at, stage_id)) AS shareCount, arg_max_null(commentCount, (fetched_at, stage_id)) AS commentCount, arg_max_null(collectCount, (fetched_at, stage_id)) AS collectCount,
         arg_max_null(duration, (fetched_at, stage_id)) AS duration, arg_max_null(createTime, (fetched_at, stage_id)) AS createTime, arg_max_null(hashtagNames, (fetched_at, stage_id)) AS hashtagNames,
         arg_max_null(musicId, (fetched_at, stage_id)) AS musicId, arg_max_null(countryCode, (fetched_at, stage_id)) AS countryCode, arg_max_null(text, (fetched_at, stage_id)) AS text,
         arg_max_null(stickerIds, (fetched_at, stage_id)) AS stickerIds,
         arg_max_null(subtitleLanguages, (fetched_at, stage_id)) AS subtitleLanguages,
         arg_max_null(mentionIds, (fetched_at, stage_id)) AS mentionIds
  FROM snap GROUP BY videoID
),
names AS (
  SELECT authorID, arg_max_null(authorName, (fetched_at, stage_id)) AS authorName FROM snap WHERE authorID IS NOT NULL GROUP BY authorID
)
