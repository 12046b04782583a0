-- Rows per batch and validation outcome.
SELECT batch_name, coalesce(CASE WHEN artist IS NULL OR artist = '' THEN 'invalid artist' WHEN title IS NULL OR title = '' THEN 'invalid title' WHEN play_cnt < 0 THEN 'negative play_cnt' WHEN listener_cnt < 0 THEN 'negative listener_cnt' WHEN coalesce(tag1, tag2, tag3, tag4, tag5) IS NULL THEN 'no tags' END, CASE WHEN artist IS NOT NULL AND artist <> '' AND title IS NOT NULL AND title <> '' AND play_cnt IS NOT NULL AND play_cnt >= 0 AND listener_cnt IS NOT NULL AND listener_cnt >= 0 AND coalesce(tag1, tag2, tag3, tag4, tag5) IS NOT NULL THEN 'valid' END, 'unclassified') AS error_reason, count(*) AS rows
FROM track_staging GROUP BY ALL
