{snapshots},
ordered AS (
  SELECT videoID, stage_id, fetched_at, playCount, diggCount, shareCount, commentCount, collectCount,
         lag(stage_id) OVER w AS prev_stage_id, lag(playCount) OVER w AS p1, lag(diggCount) OVER w AS p2,
         lag(shareCount) OVER w AS p3, lag(commentCount) OVER w AS p4, lag(collectCount) OVER w AS p5
  FROM snap WINDOW w AS (PARTITION BY videoID ORDER BY fetched_at, stage_id)
)
SELECT videoID, stage_id, fetched_at, prev_stage_id, dropped FROM (
  SELECT *, list_filter([CASE WHEN playCount < p1 THEN 'playCount' END, CASE WHEN diggCount < p2 THEN 'diggCount' END,
                         CASE WHEN shareCount < p3 THEN 'shareCount' END, CASE WHEN commentCount < p4 THEN 'commentCount' END,
                         CASE WHEN collectCount < p5 THEN 'collectCount' END], lambda x: x IS NOT NULL) AS dropped
  FROM ordered WHERE prev_stage_id IS NOT NULL)
WHERE len(dropped) > 0
