{feed}
SELECT feed_id, has_id, id_is_null, has_creator_id FROM feed_all
