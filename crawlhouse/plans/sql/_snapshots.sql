WITH parsed AS (
  SELECT stage_id, device_id, fetched_at, run_id, file_path, raw_json,
         TRY_CAST(raw_json AS JSON) AS j
  FROM crawl_staging
),
typed AS (
  SELECT stage_id, device_id, fetched_at, run_id, file_path, raw_json,
    CASE WHEN json_type(j, '$.id') IN ('VARCHAR', 'UBIGINT', 'BIGINT')
          AND regexp_full_match(json_extract_string(j, '$.id'), '[0-9]+')
         THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS videoID,
    CASE WHEN json_type(j, '$.authorMeta.id') IN ('VARCHAR', 'UBIGINT', 'BIGINT')
          AND regexp_full_match(json_extract_string(j, '$.authorMeta.id'), '[0-9]+')
         THEN TRY_CAST(json_extract_string(j, '$.authorMeta.id') AS BIGINT) END AS authorID,
    json_extract_string(j, '$.authorMeta.name') AS authorName,
    json_extract_string(j, '$.authorMeta.avatar') AS avatar,
    CASE WHEN json_type(j, '$.authorMeta.fans') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.authorMeta.fans') AS BIGINT) END AS fans,
    json_extract_string(j, '$.text') AS text,
    CASE WHEN json_type(j, '$.videoMeta.duration') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.videoMeta.duration') AS INTEGER) END AS duration,
    COALESCE(
      CASE WHEN json_type(j, '$.createTime') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN make_timestamp(CAST(round(CAST(json_extract(j, '$.createTime') AS DOUBLE) * 1000000) AS BIGINT)) END,
      CASE WHEN regexp_matches(json_extract_string(j, '$.createTimeISO'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
            AND CAST(regexp_extract(json_extract_string(j, '$.createTimeISO'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:([0-9]{1,2})', 1) AS INTEGER) < 60
           THEN try(make_timestamp(
             CAST(regexp_extract(json_extract_string(j, '$.createTimeISO'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 1) AS BIGINT),
             CAST(regexp_extract(json_extract_string(j, '$.createTimeISO'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 2) AS BIGINT),
             CAST(regexp_extract(json_extract_string(j, '$.createTimeISO'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 3) AS BIGINT),
             CAST(regexp_extract(json_extract_string(j, '$.createTimeISO'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 4) AS BIGINT),
             CAST(regexp_extract(json_extract_string(j, '$.createTimeISO'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 5) AS BIGINT),
             CAST(regexp_extract(json_extract_string(j, '$.createTimeISO'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 6) AS DOUBLE))) END
    ) AS createTime,
    json_extract_string(j, '$.webVideoUrl') AS webVideoUrl,
    CASE WHEN json_type(j, '$.playCount') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.playCount') AS BIGINT) END AS playCount,
    CASE WHEN json_type(j, '$.diggCount') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.diggCount') AS BIGINT) END AS diggCount,
    CASE WHEN json_type(j, '$.shareCount') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.shareCount') AS BIGINT) END AS shareCount,
    CASE WHEN json_type(j, '$.commentCount') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.commentCount') AS BIGINT) END AS commentCount,
    CASE WHEN json_type(j, '$.collectCount') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.collectCount') AS BIGINT) END AS collectCount,
    CASE WHEN json_type(j, '$.hashtags') = 'ARRAY'
         THEN list_transform(CAST(json_extract(j, '$.hashtags') AS JSON[]), lambda x: json_extract_string(x, '$.name')) END AS hashtagNames,
    json_extract_string(j, '$.musicMeta.musicId') AS musicId,
    json_extract_string(j, '$.locationMeta.countryCode') AS countryCode,
    CASE WHEN json_type(j, '$.effectStickers') = 'ARRAY'
         THEN list_transform(CAST(json_extract(j, '$.effectStickers') AS JSON[]), lambda x: json_extract_string(x, '$.ID')) END AS stickerIds,
    CASE WHEN json_type(j, '$.videoMeta.subtitleLinks') = 'ARRAY'
         THEN list_transform(CAST(json_extract(j, '$.videoMeta.subtitleLinks') AS JSON[]), lambda x: json_extract_string(x, '$.language')) END AS subtitleLanguages,
    CASE WHEN json_type(j, '$.detailedMentions') = 'ARRAY'
         THEN list_transform(CAST(json_extract(j, '$.detailedMentions') AS JSON[]),
                             lambda x: CASE WHEN regexp_full_match(json_extract_string(x, '$.id'), '[0-9]+')
                                            THEN TRY_CAST(json_extract_string(x, '$.id') AS BIGINT) END) END AS mentionIds
  FROM parsed
  WHERE json_type(j) = 'OBJECT'
),
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path, raw_json ORDER BY stage_id) AS rn
    FROM typed WHERE videoID IS NOT NULL)
  WHERE rn = 1
)
