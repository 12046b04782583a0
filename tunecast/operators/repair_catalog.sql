-- One row per catalog track: its newest good row, else the newest good staged row, else its newest row.
WITH own AS (
  SELECT *, coalesce(artist <> '' AND title <> '' AND play_cnt >= 0 AND listener_cnt >= 0
    AND coalesce(tag1, tag2, tag3, tag4, tag5) IS NOT NULL, false) AS good
  FROM track_catalog
), own_best AS (
  SELECT * FROM own
  QUALIFY row_number() OVER (PARTITION BY artist, title ORDER BY good DESC, load_time DESC NULLS LAST, play_cnt DESC NULLS LAST, listener_cnt DESC NULLS LAST,
    tag1 DESC NULLS LAST, tag2 DESC NULLS LAST, tag3 DESC NULLS LAST, tag4 DESC NULLS LAST, tag5 DESC NULLS LAST) = 1
), staged AS (
  SELECT *, strptime(regexp_extract(batch_name, '(\d{8}_\d{6})', 1), '%Y%m%d_%H%M%S') AS load_time FROM track_staging
  WHERE artist <> '' AND title <> '' AND play_cnt >= 0 AND listener_cnt >= 0 AND coalesce(tag1, tag2, tag3, tag4, tag5) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY artist, title ORDER BY batch_name DESC, play_cnt DESC, listener_cnt DESC,
    tag1 DESC NULLS LAST, tag2 DESC NULLS LAST, tag3 DESC NULLS LAST, tag4 DESC NULLS LAST, tag5 DESC NULLS LAST) = 1
)
SELECT artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time, 'kept' AS state FROM own_best WHERE good
UNION ALL
SELECT s.artist, s.title, s.play_cnt, s.listener_cnt, s.tag1, s.tag2, s.tag3, s.tag4, s.tag5, s.load_time, 'restored'
FROM own_best o JOIN staged s ON o.artist = s.artist AND o.title = s.title WHERE NOT o.good
UNION ALL
SELECT artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time, 'spoiled' FROM own_best o
WHERE NOT good AND NOT EXISTS (SELECT 1 FROM staged s WHERE o.artist = s.artist AND o.title = s.title)
