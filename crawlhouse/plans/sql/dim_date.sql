{snapshots}
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS dateKey, dayname(d) AS day, CAST(d AS DATE) AS date
FROM (SELECT unnest(generate_series(CAST(min(fetched_at) AS DATE), CAST(max(fetched_at) AS DATE), INTERVAL 1 DAY)) AS d FROM snap)
