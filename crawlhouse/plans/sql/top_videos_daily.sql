{snapshots},
{day}
SELECT dateKey, CAST(rank AS INTEGER) AS rank, videoID, authorID, playCount FROM (
  SELECT *, row_number() OVER (PARTITION BY dateKey ORDER BY playCount DESC, videoID) AS rank
  FROM day_snap WHERE playCount IS NOT NULL)
WHERE rank <= 10
