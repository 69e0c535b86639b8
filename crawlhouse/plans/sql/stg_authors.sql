{snapshots}
SELECT authorID, arg_max_null(authorName, (fetched_at, stage_id)) AS Name, arg_max_null(avatar, (fetched_at, stage_id)) AS avatar
FROM snap WHERE authorID IS NOT NULL GROUP BY authorID
