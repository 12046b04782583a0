-- The twenty newest catalog rows matching 'love' in artist, title or a tag.
SELECT rank, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5 FROM (
  SELECT CAST(row_number() OVER (ORDER BY load_time DESC NULLS LAST, artist ASC NULLS LAST, title ASC NULLS LAST, play_cnt ASC NULLS LAST, listener_cnt ASC NULLS LAST, tag1 ASC NULLS LAST, tag2 ASC NULLS LAST, tag3 ASC NULLS LAST, tag4 ASC NULLS LAST, tag5 ASC NULLS LAST) AS INTEGER) AS rank, * FROM track_catalog WHERE coalesce(lower(artist) LIKE '%love%', false) OR coalesce(lower(title) LIKE '%love%', false) OR coalesce(lower(tag1) LIKE '%love%', false) OR coalesce(lower(tag2) LIKE '%love%', false) OR coalesce(lower(tag3) LIKE '%love%', false) OR coalesce(lower(tag4) LIKE '%love%', false) OR coalesce(lower(tag5) LIKE '%love%', false)
) t WHERE rank <= 20
