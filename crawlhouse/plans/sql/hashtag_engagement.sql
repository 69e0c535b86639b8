{snapshots},
{latest},
tags AS (
  SELECT DISTINCT videoID, lower(t) AS hashtag, playCount
  FROM (SELECT videoID, playCount, unnest(hashtagNames) AS t FROM latest) WHERE t IS NOT NULL AND t <> ''
)
SELECT hashtag, count(*) AS video_count, CAST(sum(playCount) AS BIGINT) AS plays FROM tags GROUP BY hashtag
