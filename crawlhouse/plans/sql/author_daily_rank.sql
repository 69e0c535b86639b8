{snapshots},
{day}
SELECT dateKey, authorID, plays, CAST(dense_rank() OVER (PARTITION BY dateKey ORDER BY plays DESC) AS INTEGER) AS rank
FROM (SELECT dateKey, authorID, CAST(sum(playCount) AS BIGINT) AS plays FROM day_snap
      WHERE authorID IS NOT NULL GROUP BY dateKey, authorID)
WHERE plays IS NOT NULL
