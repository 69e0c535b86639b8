{snapshots},
own AS (SELECT *, CAST(date_trunc('month', fetched_at) AS DATE) AS p FROM snap WHERE authorID IS NOT NULL AND fetched_at IS NOT NULL),
periods AS (SELECT authorID, p, count(DISTINCT videoID) AS videos FROM own GROUP BY authorID, p),
plays AS (
  SELECT t.authorID, t.p, s.videoID, arg_max(s.playCount, (s.fetched_at, s.stage_id)) AS here,
         arg_max(s.playCount, (s.fetched_at, s.stage_id)) FILTER (WHERE s.p < t.p) AS earlier
  FROM periods t JOIN own s ON s.authorID = t.authorID AND s.p <= t.p WHERE s.playCount IS NOT NULL GROUP BY ALL),
sums AS (SELECT authorID, p, sum(here) AS plays, sum(here - earlier) AS plays_growth FROM plays GROUP BY ALL),
fans AS (
  SELECT t.authorID, t.p, arg_max(s.fans, (s.fetched_at, s.stage_id)) AS here,
         arg_max(s.fans, (s.fetched_at, s.stage_id)) FILTER (WHERE s.p < t.p) AS earlier
  FROM periods t JOIN own s ON s.authorID = t.authorID AND s.p <= t.p WHERE s.fans IS NOT NULL GROUP BY ALL)
SELECT authorID, p AS month, fans.here AS fans, fans.here - fans.earlier AS fans_growth, plays, plays_growth
FROM periods LEFT JOIN sums USING (authorID, p) LEFT JOIN fans USING (authorID, p)
