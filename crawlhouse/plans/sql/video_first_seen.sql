{snapshots}
SELECT videoID, arg_max_null(createTime, (fetched_at, stage_id)) AS create_time, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT (device_id, fetched_at)) AS run_count,
       (epoch_us(min(fetched_at)) - epoch_us(arg_max_null(createTime, (fetched_at, stage_id)))) / 3.6e9 AS lag_hours
FROM snap GROUP BY videoID
