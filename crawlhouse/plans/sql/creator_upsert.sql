{feed}
SELECT creator_id, arg_max_null(name, feed_id) AS name, arg_max_null(followers, feed_id) AS followers,
       arg_max_null(extra, feed_id) AS extra
FROM feed_all WHERE has_creator_id AND followers_ok
GROUP BY creator_id
