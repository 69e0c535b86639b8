{snapshots},
{day}
SELECT dateKey, date, dayname(date) AS day, count(*) AS video_count, CAST(sum(playCount) AS BIGINT) AS plays,
       CAST(sum(diggCount) AS BIGINT) AS diggs, CAST(sum(shareCount) AS BIGINT) AS shares,
       CAST(sum(commentCount) AS BIGINT) AS comments, CAST(sum(collectCount) AS BIGINT) AS collects
FROM day_snap GROUP BY dateKey, date
