{feed}
SELECT feed_id, creator_id, name, followers, NOT followers_ok AS rejected, extra
FROM feed_all WHERE processed = false AND has_creator_id
