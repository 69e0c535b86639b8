{snapshots},
{latest}
SELECT countryCode, count(*) AS video_count, CAST(sum(playCount) AS BIGINT) AS plays, avg(playCount) AS avg_plays
FROM latest WHERE countryCode IS NOT NULL GROUP BY countryCode
