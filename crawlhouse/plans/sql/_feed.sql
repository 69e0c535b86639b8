WITH feed_json AS (
  SELECT feed_id, device_id, fetched_at, file_path, processed, raw_json, TRY_CAST(raw_json AS JSON) AS j
  FROM feed_staging
),
feed_text AS (
  SELECT *, CASE json_type(j, '$.create_time') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN json_extract_string(j, '$.create_time') ELSE json_extract(j, '$.create_time')::VARCHAR END AS ct FROM feed_json
),
feed AS (
  SELECT feed_id, device_id, fetched_at, file_path, processed, raw_json,
    json_type(j, '$.id') IS NOT NULL AS has_id,
    COALESCE(json_type(j, '$.id') = 'NULL', false) AS id_is_null,
    json_type(j, '$.creator.id') IS NOT NULL AS has_creator_id,
    COALESCE(json_type(j, '$.creator.id') = 'NULL', false) AS creator_id_is_null,
    json_type(j, '$.id') AS id_type,
    CASE json_type(j, '$.id') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN json_extract_string(j, '$.id') ELSE json_extract(j, '$.id')::VARCHAR END AS video_id,
    CASE json_type(j, '$.creator.id') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN json_extract_string(j, '$.creator.id') ELSE json_extract(j, '$.creator.id')::VARCHAR END AS creator_id,
    CASE json_type(j, '$.creator.name') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN json_extract_string(j, '$.creator.name') ELSE json_extract(j, '$.creator.name')::VARCHAR END AS name,
    CASE json_type(j, '$.title') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN json_extract_string(j, '$.title') ELSE json_extract(j, '$.title')::VARCHAR END AS title,
    CASE json_type(j, '$.description') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN json_extract_string(j, '$.description') ELSE json_extract(j, '$.description')::VARCHAR END AS description,
    CASE json_type(j, '$.duration') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN json_extract_string(j, '$.duration') ELSE json_extract(j, '$.duration')::VARCHAR END AS duration_text,
    CASE json_type(j, '$.creator.followers') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN json_extract_string(j, '$.creator.followers') ELSE json_extract(j, '$.creator.followers')::VARCHAR END AS followers_text,
    ct AS create_time_text,
    CASE json_type(j, '$.stats') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN json_extract_string(j, '$.stats') ELSE json_extract(j, '$.stats')::VARCHAR END AS stats_text,
    json_extract(j, '$.stats')::VARCHAR AS stats,
    json_extract(j, '$.creator')::VARCHAR AS extra,
    CASE WHEN json_type(j, '$.duration') IS NULL OR json_type(j, '$.duration') = 'NULL' THEN NULL WHEN regexp_full_match(CASE json_type(j, '$.duration') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN json_extract_string(j, '$.duration') ELSE json_extract(j, '$.duration')::VARCHAR END, '[0-9]+') AND TRY_CAST(CASE json_type(j, '$.duration') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN json_extract_string(j, '$.duration') ELSE json_extract(j, '$.duration')::VARCHAR END AS HUGEINT) <= 18446744073709551615 THEN CAST(TRY_CAST(CASE json_type(j, '$.duration') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN json_extract_string(j, '$.duration') ELSE json_extract(j, '$.duration')::VARCHAR END AS HUGEINT) AS DECIMAL(20,0)) END AS duration_seconds,
    (json_type(j, '$.duration') IS NULL OR json_type(j, '$.duration') = 'NULL' OR (regexp_full_match(CASE json_type(j, '$.duration') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN json_extract_string(j, '$.duration') ELSE json_extract(j, '$.duration')::VARCHAR END, '[0-9]+') AND TRY_CAST(CASE json_type(j, '$.duration') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN json_extract_string(j, '$.duration') ELSE json_extract(j, '$.duration')::VARCHAR END AS HUGEINT) <= 18446744073709551615)) AS duration_ok,
    CASE WHEN json_type(j, '$.creator.followers') IS NULL OR json_type(j, '$.creator.followers') = 'NULL' THEN NULL WHEN regexp_full_match(CASE json_type(j, '$.creator.followers') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN json_extract_string(j, '$.creator.followers') ELSE json_extract(j, '$.creator.followers')::VARCHAR END, '[0-9]+') AND TRY_CAST(CASE json_type(j, '$.creator.followers') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN json_extract_string(j, '$.creator.followers') ELSE json_extract(j, '$.creator.followers')::VARCHAR END AS HUGEINT) <= 18446744073709551615 THEN CAST(TRY_CAST(CASE json_type(j, '$.creator.followers') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN json_extract_string(j, '$.creator.followers') ELSE json_extract(j, '$.creator.followers')::VARCHAR END AS HUGEINT) AS DECIMAL(20,0)) END AS followers,
    (json_type(j, '$.creator.followers') IS NULL OR json_type(j, '$.creator.followers') = 'NULL' OR (regexp_full_match(CASE json_type(j, '$.creator.followers') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN json_extract_string(j, '$.creator.followers') ELSE json_extract(j, '$.creator.followers')::VARCHAR END, '[0-9]+') AND TRY_CAST(CASE json_type(j, '$.creator.followers') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN json_extract_string(j, '$.creator.followers') ELSE json_extract(j, '$.creator.followers')::VARCHAR END AS HUGEINT) <= 18446744073709551615)) AS followers_ok,
    CASE WHEN json_type(j, '$.create_time') IS NULL OR json_type(j, '$.create_time') = 'NULL' THEN NULL
       WHEN regexp_matches(ct, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
        AND CAST(regexp_extract(ct, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:([0-9]{1,2})', 1) AS INTEGER) < 60
       THEN try(make_timestamp(
         CAST(regexp_extract(ct, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 1) AS BIGINT),
         CAST(regexp_extract(ct, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 2) AS BIGINT),
         CAST(regexp_extract(ct, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 3) AS BIGINT),
         CAST(regexp_extract(ct, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 4) AS BIGINT),
         CAST(regexp_extract(ct, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 5) AS BIGINT),
         CAST(regexp_extract(ct, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 6) AS DOUBLE))) END AS created_at
  FROM feed_text
),
feed_all AS (
  SELECT *, (created_at IS NOT NULL OR json_type(j2, '$.create_time') IS NULL OR json_type(j2, '$.create_time') = 'NULL') AS time_ok
  FROM (SELECT feed.*, TRY_CAST(raw_json AS JSON) AS j2 FROM feed)
)
