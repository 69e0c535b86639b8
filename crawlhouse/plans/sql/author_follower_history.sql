{snapshots},
per_day AS (
  SELECT authorID, CAST(strftime(fetched_at, '%Y%m%d') AS INTEGER) AS dateKey, arg_max_null(fans, (fetched_at, stage_id)) AS fans
  FROM snap WHERE authorID IS NOT NULL GROUP BY 1, 2
)
SELECT authorID, dateKey, fans, lag(dateKey) OVER w AS prev_dateKey, fans - lag(fans) OVER w AS fans_delta
FROM per_day WINDOW w AS (PARTITION BY authorID ORDER BY dateKey)
