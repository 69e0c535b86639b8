{snapshots},
{day}
SELECT CASE WHEN grouping(month, dateKey) = 0 THEN 'day' WHEN grouping(month, dateKey) = 1 THEN 'month' ELSE 'all' END AS level,
       month, dateKey, count(*) AS video_days, CAST(sum(playCount) AS BIGINT) AS plays
FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM day_snap)
GROUP BY ROLLUP (month, dateKey)
