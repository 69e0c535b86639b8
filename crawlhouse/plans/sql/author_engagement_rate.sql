{snapshots},
{latest}
SELECT authorID, count(*) AS video_count, CAST(sum(playCount) AS BIGINT) AS plays,
       CAST(sum(diggCount + commentCount + shareCount) AS BIGINT) AS interactions,
       CASE WHEN sum(playCount) = 0 THEN NULL ELSE sum(diggCount + commentCount + shareCount) / sum(playCount) END AS rate
FROM latest WHERE authorID IS NOT NULL AND playCount IS NOT NULL AND diggCount IS NOT NULL
  AND commentCount IS NOT NULL AND shareCount IS NOT NULL
GROUP BY authorID
