{feed}
SELECT feed_id, create_time_text, created_at, time_ok AS ok FROM feed_all
