{snapshots}
SELECT stage_id, COALESCE(array_to_string(list_filter(hashtagNames, lambda x: x IS NOT NULL AND x <> ''), ','), '') AS hashtag_list
FROM typed
