{snapshots},
{latest},
l AS (SELECT DISTINCT videoID, unnest(subtitleLanguages) AS language FROM latest),
total AS (SELECT count(*) AS n FROM latest)
SELECT language, count(*) AS video_count, count(*) / any_value(total.n) AS share
FROM l, total WHERE language IS NOT NULL GROUP BY language
