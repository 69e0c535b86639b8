{snapshots},
{latest}
SELECT dayname(createTime) AS weekday, CAST(hour(createTime) AS INTEGER) AS hour, count(*) AS video_count
FROM latest WHERE createTime IS NOT NULL GROUP BY 1, 2
