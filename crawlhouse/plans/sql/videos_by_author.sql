{snapshots},
{latest}
SELECT l.authorID, n.authorName, count(*) AS video_count, CAST(sum(duration) AS BIGINT) AS total_duration,
       min(createTime) AS first_post, max(createTime) AS last_post
FROM latest l JOIN names n USING (authorID) WHERE l.authorID IS NOT NULL GROUP BY l.authorID, n.authorName
