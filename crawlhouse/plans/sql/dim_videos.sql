{snapshots}
SELECT videoID, arg_max_null(authorID, (fetched_at, stage_id)) AS authorID, arg_max_null(text, (fetched_at, stage_id)) AS textContent, arg_max_null(duration, (fetched_at, stage_id)) AS duration,
       arg_max_null(createTime, (fetched_at, stage_id)) AS createTime, arg_max_null(webVideoUrl, (fetched_at, stage_id)) AS webVideoUrl,
       COALESCE(array_to_string(list_filter(arg_max_null(hashtagNames, (fetched_at, stage_id)), lambda x: x IS NOT NULL AND x <> ''), ','), '') AS hashtagList
FROM snap GROUP BY videoID
