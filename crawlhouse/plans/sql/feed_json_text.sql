{feed}
SELECT feed_id, video_id AS id_text, title AS title_text, name AS creator_name, stats_text AS stats_json FROM feed_all
