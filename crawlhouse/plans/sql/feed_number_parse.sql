{feed}
SELECT feed_id, duration_text, duration_seconds, duration_ok, followers_text, followers, followers_ok FROM feed_all
