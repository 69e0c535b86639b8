{snapshots},
labels AS (
  SELECT author_id, arg_max(category, (assigned_at, category)) AS category FROM author_categories GROUP BY author_id
)
SELECT a.authorID, a.authorName, a.avatarUrl, l.category AS authorCategory FROM (
  SELECT authorID, arg_max_null(authorName, (fetched_at, stage_id)) AS authorName, arg_max_null(avatar, (fetched_at, stage_id)) AS avatarUrl
  FROM snap WHERE authorID IS NOT NULL GROUP BY authorID) a
LEFT JOIN labels l ON a.authorID = l.author_id
