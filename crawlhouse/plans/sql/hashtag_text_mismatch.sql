{snapshots},
{latest},
caps AS (
  SELECT videoID, regexp_extract_all(text, '#([^\s#]+)', 1) AS tags,
         list_filter(hashtagNames, lambda x: x IS NOT NULL AND x <> '') AS listed
  FROM latest
),
absent AS (
  SELECT videoID, list_filter(tags, lambda t: NOT list_contains(COALESCE(listed, []), t)) AS m FROM caps
)
SELECT videoID, list_filter(m, lambda x, i: list_position(m, x) = i) AS missing FROM absent WHERE len(m) > 0
