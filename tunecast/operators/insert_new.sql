-- Valid rows of the first staging batch whose key is new to the catalog.
WITH batch AS (SELECT * FROM track_staging WHERE batch_name = (SELECT min(batch_name) FROM track_staging))
SELECT artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, strptime(regexp_extract((SELECT min(batch_name) FROM track_staging), '(\d{8}_\d{6})', 1), '%Y%m%d_%H%M%S') AS load_time
FROM batch b WHERE artist IS NOT NULL AND artist <> '' AND title IS NOT NULL AND title <> '' AND play_cnt IS NOT NULL AND play_cnt >= 0 AND listener_cnt IS NOT NULL AND listener_cnt >= 0 AND coalesce(tag1, tag2, tag3, tag4, tag5) IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM track_catalog c WHERE c.artist = b.artist AND c.title = b.title)
