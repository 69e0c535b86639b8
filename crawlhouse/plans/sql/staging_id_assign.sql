{runfiles},
{fresh}
SELECT e.file_path, e.pos, CAST(base.b + o.before + e.pos + 1 AS BIGINT) AS stage_id
FROM elems e JOIN offs o USING (file_path), base
