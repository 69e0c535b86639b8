WITH named AS (
  SELECT file_path, body, regexp_extract(file_path, '([^/]*)$', 1) AS seg FROM run_files
),
stamped AS (
  SELECT file_path, body, seg,
    CASE WHEN regexp_matches(seg, '^(.+)_run_([0-9]{2})([0-9]{2})([0-9]{4})T([0-9]{2})([0-9]{2})([0-9]{2})Z[.]json$')
          AND CAST(regexp_extract(seg, '^(.+)_run_([0-9]{2})([0-9]{2})([0-9]{4})T([0-9]{2})([0-9]{2})([0-9]{2})Z[.]json$', 7) AS INTEGER) < 60
      THEN try(make_timestamp(
        CAST(regexp_extract(seg, '^(.+)_run_([0-9]{2})([0-9]{2})([0-9]{4})T([0-9]{2})([0-9]{2})([0-9]{2})Z[.]json$', 4) AS BIGINT),
        CAST(regexp_extract(seg, '^(.+)_run_([0-9]{2})([0-9]{2})([0-9]{4})T([0-9]{2})([0-9]{2})([0-9]{2})Z[.]json$', 3) AS BIGINT),
        CAST(regexp_extract(seg, '^(.+)_run_([0-9]{2})([0-9]{2})([0-9]{4})T([0-9]{2})([0-9]{2})([0-9]{2})Z[.]json$', 2) AS BIGINT),
        CAST(regexp_extract(seg, '^(.+)_run_([0-9]{2})([0-9]{2})([0-9]{4})T([0-9]{2})([0-9]{2})([0-9]{2})Z[.]json$', 5) AS BIGINT),
        CAST(regexp_extract(seg, '^(.+)_run_([0-9]{2})([0-9]{2})([0-9]{4})T([0-9]{2})([0-9]{2})([0-9]{2})Z[.]json$', 6) AS BIGINT),
        CAST(regexp_extract(seg, '^(.+)_run_([0-9]{2})([0-9]{2})([0-9]{4})T([0-9]{2})([0-9]{2})([0-9]{2})Z[.]json$', 7) AS DOUBLE))) END AS fetched_at,
    regexp_extract(seg, '^(.+)_run_([0-9]{2})([0-9]{2})([0-9]{4})T([0-9]{2})([0-9]{2})([0-9]{2})Z[.]json$', 1) AS device,
    json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY' AS is_array
  FROM named
),
runs AS (
  SELECT file_path, body, seg, fetched_at, CASE WHEN fetched_at IS NOT NULL THEN device END AS device_id,
         fetched_at IS NOT NULL AS ok, is_array,
         CASE WHEN is_array THEN CAST(json_array_length(body) AS INTEGER) END AS item_count
  FROM stamped
)
