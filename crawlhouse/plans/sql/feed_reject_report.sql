{feed}
SELECT feed_id, fetched_at, reasons FROM (
  SELECT feed_id, fetched_at,
         list_filter([CASE WHEN NOT duration_ok THEN 'bad_duration' END,
                      CASE WHEN NOT followers_ok THEN 'bad_followers' END,
                      CASE WHEN NOT time_ok THEN 'bad_create_time' END], lambda x: x IS NOT NULL) AS reasons
  FROM feed_all)
WHERE len(reasons) > 0
