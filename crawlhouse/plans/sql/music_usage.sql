{snapshots},
{latest}
SELECT musicId, count(*) AS video_count, count(DISTINCT authorID) AS author_count, CAST(sum(playCount) AS BIGINT) AS plays
FROM latest WHERE musicId IS NOT NULL GROUP BY musicId
