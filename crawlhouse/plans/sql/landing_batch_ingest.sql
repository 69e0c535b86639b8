{runfiles},
{fresh}
SELECT CAST(base.b + o.before + e.pos + 1 AS BIGINT) AS stage_id, e.file_path, e.pos, e.device_id, e.fetched_at, e.raw_json,
       false AS processed
FROM elems e JOIN offs o USING (file_path), base
