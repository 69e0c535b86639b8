{feed}
SELECT video_id, list_sort(list(DISTINCT creator_id)) AS creator_ids, arg_min(creator_id, feed_id) AS first_creator,
       count(*) AS rows
FROM feed_all
WHERE id_type IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND has_creator_id AND NOT creator_id_is_null
GROUP BY video_id
HAVING count(DISTINCT creator_id) >= 2
