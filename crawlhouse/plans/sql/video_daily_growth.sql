{snapshots},
{day}
SELECT videoID, dateKey, playCount, lag(dateKey) OVER w AS prev_dateKey, playCount - lag(playCount) OVER w AS plays_delta
FROM day_snap WINDOW w AS (PARTITION BY videoID ORDER BY dateKey)
