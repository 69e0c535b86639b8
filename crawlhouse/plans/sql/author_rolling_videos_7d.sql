{snapshots},
seen AS (SELECT DISTINCT authorID, videoID, CAST(fetched_at AS DATE) AS d FROM snap WHERE authorID IS NOT NULL),
days AS (SELECT DISTINCT authorID, d FROM seen)
SELECT days.authorID, CAST(strftime(days.d, '%Y%m%d') AS INTEGER) AS dateKey,
       count(DISTINCT seen.videoID) FILTER (WHERE seen.d = days.d) AS videos_day,
       count(DISTINCT seen.videoID) AS videos_7d
FROM days JOIN seen ON seen.authorID = days.authorID AND seen.d BETWEEN days.d - INTERVAL 6 DAY AND days.d
GROUP BY days.authorID, days.d
