-- Staging rows that may enter the catalog.
SELECT * FROM track_staging
WHERE artist IS NOT NULL AND artist <> '' AND title IS NOT NULL AND title <> '' AND play_cnt IS NOT NULL AND play_cnt >= 0 AND listener_cnt IS NOT NULL AND listener_cnt >= 0 AND coalesce(tag1, tag2, tag3, tag4, tag5) IS NOT NULL
