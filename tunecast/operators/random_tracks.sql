-- A seeded sample of ten catalog rows (seed 'tunecast').
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY md5('tunecast' || '|' || artist || '|' || title) ASC NULLS LAST, play_cnt ASC NULLS LAST, listener_cnt ASC NULLS LAST, tag1 ASC NULLS LAST, tag2 ASC NULLS LAST, tag3 ASC NULLS LAST, tag4 ASC NULLS LAST, tag5 ASC NULLS LAST, load_time ASC NULLS LAST) AS INTEGER) AS rank, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time FROM track_catalog
) t WHERE rank <= 10
