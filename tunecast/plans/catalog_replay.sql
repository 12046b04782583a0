-- The catalog after applying every staging batch in batch-name order, each at the time in its name.
WITH RECURSIVE
batches AS (
  SELECT batch_name, CAST(row_number() OVER (ORDER BY batch_name) AS INTEGER) AS n,
    strptime(regexp_extract(batch_name, '(\d{8}_\d{6})', 1), '%Y%m%d_%H%M%S') AS as_of
  FROM (SELECT DISTINCT batch_name FROM track_staging) d
),
staged AS (SELECT s.*, b.n, b.as_of FROM track_staging s JOIN batches b USING (batch_name)),
src AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY n, artist, title ORDER BY play_cnt DESC NULLS LAST, listener_cnt DESC NULLS LAST, tag1 DESC NULLS LAST, tag2 DESC NULLS LAST, tag3 DESC NULLS LAST, tag4 DESC NULLS LAST, tag5 DESC NULLS LAST) AS rn
    FROM staged
  ) r WHERE rn = 1
),
first_valid AS (
  SELECT artist, title, min(n) AS n FROM staged v
  WHERE artist IS NOT NULL AND artist <> '' AND title IS NOT NULL AND title <> '' AND play_cnt IS NOT NULL AND play_cnt >= 0 AND listener_cnt IS NOT NULL AND listener_cnt >= 0 AND coalesce(tag1, tag2, tag3, tag4, tag5) IS NOT NULL AND NOT EXISTS (SELECT 1 FROM track_catalog c WHERE c.artist = v.artist AND c.title = v.title)
  GROUP BY artist, title
),
instances AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT 0 AS start, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time FROM track_catalog
    UNION ALL
    SELECT v.n, v.artist, v.title, v.play_cnt, v.listener_cnt, v.tag1, v.tag2, v.tag3, v.tag4, v.tag5, v.as_of
    FROM staged v JOIN first_valid f ON v.artist = f.artist AND v.title = f.title AND v.n = f.n
    WHERE v.artist IS NOT NULL AND v.artist <> '' AND v.title IS NOT NULL AND v.title <> '' AND v.play_cnt IS NOT NULL AND v.play_cnt >= 0 AND v.listener_cnt IS NOT NULL AND v.listener_cnt >= 0 AND coalesce(v.tag1, v.tag2, v.tag3, v.tag4, v.tag5) IS NOT NULL
  ) i
),
rec AS (
  SELECT 0 AS step, id, start, artist, title, start = 0 AS active,
    i.play_cnt AS i_play_cnt, i.listener_cnt AS i_listener_cnt, i.tag1 AS i_tag1, i.tag2 AS i_tag2, i.tag3 AS i_tag3, i.tag4 AS i_tag4, i.tag5 AS i_tag5, i.load_time AS i_load_time,
    CASE WHEN start = 0 THEN play_cnt END AS play_cnt, CASE WHEN start = 0 THEN listener_cnt END AS listener_cnt, CASE WHEN start = 0 THEN tag1 END AS tag1, CASE WHEN start = 0 THEN tag2 END AS tag2, CASE WHEN start = 0 THEN tag3 END AS tag3, CASE WHEN start = 0 THEN tag4 END AS tag4, CASE WHEN start = 0 THEN tag5 END AS tag5, CASE WHEN start = 0 THEN load_time END AS load_time
  FROM instances i
  UNION ALL
  SELECT r.step + 1, r.id, r.start, r.artist, r.title, r.active OR r.start = r.step + 1,
    r.i_play_cnt, r.i_listener_cnt, r.i_tag1, r.i_tag2, r.i_tag3, r.i_tag4, r.i_tag5, r.i_load_time,
    CASE WHEN r.start = r.step + 1 THEN r.i_play_cnt WHEN r.active AND s.n IS NOT NULL AND coalesce(r.play_cnt <> s.play_cnt OR r.listener_cnt <> s.listener_cnt, false) THEN s.play_cnt ELSE r.play_cnt END, CASE WHEN r.start = r.step + 1 THEN r.i_listener_cnt WHEN r.active AND s.n IS NOT NULL AND coalesce(r.play_cnt <> s.play_cnt OR r.listener_cnt <> s.listener_cnt, false) THEN s.listener_cnt ELSE r.listener_cnt END, CASE WHEN r.start = r.step + 1 THEN r.i_tag1 WHEN r.active AND s.n IS NOT NULL AND coalesce(r.play_cnt <> s.play_cnt OR r.listener_cnt <> s.listener_cnt, false) THEN s.tag1 ELSE r.tag1 END, CASE WHEN r.start = r.step + 1 THEN r.i_tag2 WHEN r.active AND s.n IS NOT NULL AND coalesce(r.play_cnt <> s.play_cnt OR r.listener_cnt <> s.listener_cnt, false) THEN s.tag2 ELSE r.tag2 END, CASE WHEN r.start = r.step + 1 THEN r.i_tag3 WHEN r.active AND s.n IS NOT NULL AND coalesce(r.play_cnt <> s.play_cnt OR r.listener_cnt <> s.listener_cnt, false) THEN s.tag3 ELSE r.tag3 END, CASE WHEN r.start = r.step + 1 THEN r.i_tag4 WHEN r.active AND s.n IS NOT NULL AND coalesce(r.play_cnt <> s.play_cnt OR r.listener_cnt <> s.listener_cnt, false) THEN s.tag4 ELSE r.tag4 END, CASE WHEN r.start = r.step + 1 THEN r.i_tag5 WHEN r.active AND s.n IS NOT NULL AND coalesce(r.play_cnt <> s.play_cnt OR r.listener_cnt <> s.listener_cnt, false) THEN s.tag5 ELSE r.tag5 END, CASE WHEN r.start = r.step + 1 THEN r.i_load_time WHEN r.active AND s.n IS NOT NULL AND coalesce(r.play_cnt <> s.play_cnt OR r.listener_cnt <> s.listener_cnt, false) THEN s.as_of ELSE r.load_time END
  FROM rec r LEFT JOIN src s ON s.n = r.step + 1 AND s.artist = r.artist AND s.title = r.title
  WHERE r.step < (SELECT coalesce(max(n), 0) FROM batches)
)
SELECT artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time FROM rec
WHERE active AND step = (SELECT coalesce(max(n), 0) FROM batches)
