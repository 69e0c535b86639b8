{feed}
SELECT feed_id, video_id, creator_id, title, description, created_at, duration_seconds, stats, raw_json,
       NOT (duration_ok AND time_ok) AS rejected
FROM feed_all WHERE processed = false AND has_id
