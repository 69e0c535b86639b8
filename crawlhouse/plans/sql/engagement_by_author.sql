{snapshots},
per_video AS (
  SELECT videoID,
         arg_max_null(authorID, (fetched_at, stage_id)) AS authorID,
         arg_max_null(playCount, (fetched_at, stage_id)) AS playCount,
         arg_max_null(diggCount, (fetched_at, stage_id)) AS diggCount,
         arg_max_null(shareCount, (fetched_at, stage_id)) AS shareCount,
         arg_max_null(commentCount, (fetched_at, stage_id)) AS commentCount,
         arg_max_null(collectCount, (fetched_at, stage_id)) AS collectCount
  FROM snap GROUP BY videoID
),
names AS (
  SELECT authorID, arg_max_null(authorName, (fetched_at, stage_id)) AS authorName
  FROM snap WHERE authorID IS NOT NULL GROUP BY authorID
)
SELECT p.authorID, n.authorName, count(*) AS video_count,
       CAST(sum(playCount) AS BIGINT) AS plays, CAST(sum(diggCount) AS BIGINT) AS diggs,
       CAST(sum(shareCount) AS BIGINT) AS shares, CAST(sum(commentCount) AS BIGINT) AS comments,
       CAST(sum(collectCount) AS BIGINT) AS collects
FROM per_video p JOIN names n USING (authorID)
WHERE p.authorID IS NOT NULL
GROUP BY p.authorID, n.authorName
