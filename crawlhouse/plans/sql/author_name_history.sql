{snapshots},
ordered AS (
  SELECT authorID, fetched_at, stage_id, authorName,
         lag(authorName) OVER (PARTITION BY authorID ORDER BY fetched_at, stage_id) AS prev_name,
         row_number() OVER (PARTITION BY authorID ORDER BY fetched_at, stage_id) AS rn
  FROM snap WHERE authorID IS NOT NULL
),
starts AS (SELECT * FROM ordered WHERE rn = 1 OR prev_name IS DISTINCT FROM authorName)
SELECT authorID, CAST(row_number() OVER w AS INTEGER) AS version, authorName AS name, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to, lead(fetched_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY authorID ORDER BY fetched_at, stage_id)
