{snapshots}
SELECT c.stage_id, t.createTime AS create_time,
       CASE WHEN t.createTime IS NULL THEN NULL
            WHEN json_type(TRY_CAST(c.raw_json AS JSON), '$.createTime') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'epoch'
            ELSE 'iso' END AS source
FROM crawl_staging c LEFT JOIN typed t USING (stage_id)
