{snapshots},
{latest},
s AS (SELECT DISTINCT videoID, playCount, unnest(stickerIds) AS sticker_id FROM latest)
SELECT sticker_id, count(*) AS video_count, CAST(sum(playCount) AS BIGINT) AS plays FROM s
WHERE sticker_id IS NOT NULL GROUP BY sticker_id
