SELECT CAST(extract_time AS DATE) AS date, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'SUCCESS') AS successes, count(*) FILTER (WHERE status = 'FAILED') AS failures,
       count(*) FILTER (WHERE status = 'FAILED') / count(*) AS failure_rate,
       COALESCE(list_sort(list(DISTINCT file_name) FILTER (WHERE status = 'FAILED' AND file_name IS NOT NULL)), []) AS failed_steps
FROM run_log WHERE extract_time IS NOT NULL GROUP BY 1
