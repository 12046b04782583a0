-- Invalid staging rows with their first failed rule, stamped 2025-06-01 00:00.
SELECT * FROM (
  SELECT *, CASE WHEN artist IS NULL OR artist = '' THEN 'invalid artist' WHEN title IS NULL OR title = '' THEN 'invalid title' WHEN play_cnt < 0 THEN 'negative play_cnt' WHEN listener_cnt < 0 THEN 'negative listener_cnt' WHEN coalesce(tag1, tag2, tag3, tag4, tag5) IS NULL THEN 'no tags' END AS error_reason, TIMESTAMP '2025-06-01 00:00:00' AS load_time
  FROM track_staging
) t WHERE error_reason IS NOT NULL
