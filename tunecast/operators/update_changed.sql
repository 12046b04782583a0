-- The catalog after the first staging batch overwrites rows whose counts changed.
WITH batch AS (SELECT * FROM track_staging WHERE batch_name = (SELECT min(batch_name) FROM track_staging)),
src AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY artist, title ORDER BY play_cnt DESC NULLS LAST, listener_cnt DESC NULLS LAST, tag1 DESC NULLS LAST, tag2 DESC NULLS LAST, tag3 DESC NULLS LAST, tag4 DESC NULLS LAST, tag5 DESC NULLS LAST) AS rn
    FROM batch
  ) r WHERE rn = 1
)
SELECT c.artist, c.title,
  CASE WHEN coalesce(c.play_cnt <> s.play_cnt OR c.listener_cnt <> s.listener_cnt, false) THEN s.play_cnt ELSE c.play_cnt END AS play_cnt,
  CASE WHEN coalesce(c.play_cnt <> s.play_cnt OR c.listener_cnt <> s.listener_cnt, false) THEN s.listener_cnt ELSE c.listener_cnt END AS listener_cnt,
  CASE WHEN coalesce(c.play_cnt <> s.play_cnt OR c.listener_cnt <> s.listener_cnt, false) THEN s.tag1 ELSE c.tag1 END AS tag1,
  CASE WHEN coalesce(c.play_cnt <> s.play_cnt OR c.listener_cnt <> s.listener_cnt, false) THEN s.tag2 ELSE c.tag2 END AS tag2,
  CASE WHEN coalesce(c.play_cnt <> s.play_cnt OR c.listener_cnt <> s.listener_cnt, false) THEN s.tag3 ELSE c.tag3 END AS tag3,
  CASE WHEN coalesce(c.play_cnt <> s.play_cnt OR c.listener_cnt <> s.listener_cnt, false) THEN s.tag4 ELSE c.tag4 END AS tag4,
  CASE WHEN coalesce(c.play_cnt <> s.play_cnt OR c.listener_cnt <> s.listener_cnt, false) THEN s.tag5 ELSE c.tag5 END AS tag5,
  CASE WHEN coalesce(c.play_cnt <> s.play_cnt OR c.listener_cnt <> s.listener_cnt, false) THEN strptime(regexp_extract((SELECT min(batch_name) FROM track_staging), '(\d{8}_\d{6})', 1), '%Y%m%d_%H%M%S') ELSE c.load_time END AS load_time
FROM track_catalog c LEFT JOIN src s ON c.artist = s.artist AND c.title = s.title
