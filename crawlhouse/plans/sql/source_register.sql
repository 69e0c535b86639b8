WITH wanted(source_name, source_url, pos) AS (
  VALUES ('shortvid', 'https://www.shortvid.example', 0), ('Clipnest', 'https://clipnest.example', 1),
         ('clipnest', 'https://CLIPNEST.example', 2)
),
reg AS (
  SELECT lower(strip_accents(source_name)) AS n, lower(strip_accents(source_url)) AS u, min(id_config) AS id
  FROM source_registry WHERE source_name IS NOT NULL AND source_url IS NOT NULL GROUP BY 1, 2
),
w AS (
  SELECT source_name, source_url, min(pos) AS pos, lower(strip_accents(source_name)) AS n, lower(strip_accents(source_url)) AS u
  FROM wanted GROUP BY source_name, source_url
),
m AS (SELECT w.*, reg.id FROM w LEFT JOIN reg USING (n, u)),
newg AS (SELECT n, u, min(pos) AS first FROM m WHERE id IS NULL GROUP BY n, u),
numbered AS (
  SELECT n, u, (SELECT max(id_config) FROM source_registry) + row_number() OVER (ORDER BY first) AS nid FROM newg
)
SELECT m.source_name, m.source_url, CAST(COALESCE(m.id, numbered.nid) AS BIGINT) AS id_config, m.id IS NULL AS created
FROM m LEFT JOIN numbered USING (n, u)
