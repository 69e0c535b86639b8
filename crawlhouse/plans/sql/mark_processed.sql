SELECT feed_id, CASE WHEN processed = false THEN true ELSE processed END AS processed FROM feed_staging
