-- The ten newest catalog rows suiting Clear weather and tagged 'dance'.
SELECT rank, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5 FROM (
  SELECT CAST(row_number() OVER (ORDER BY load_time DESC NULLS LAST, artist ASC NULLS LAST, title ASC NULLS LAST, play_cnt ASC NULLS LAST, listener_cnt ASC NULLS LAST, tag1 ASC NULLS LAST, tag2 ASC NULLS LAST, tag3 ASC NULLS LAST, tag4 ASC NULLS LAST, tag5 ASC NULLS LAST) AS INTEGER) AS rank, * FROM track_catalog WHERE (coalesce(contains(lower(tag1), 'happy'), false) OR coalesce(contains(lower(tag2), 'happy'), false) OR coalesce(contains(lower(tag3), 'happy'), false) OR coalesce(contains(lower(tag4), 'happy'), false) OR coalesce(contains(lower(tag5), 'happy'), false) OR coalesce(contains(lower(tag1), 'love'), false) OR coalesce(contains(lower(tag2), 'love'), false) OR coalesce(contains(lower(tag3), 'love'), false) OR coalesce(contains(lower(tag4), 'love'), false) OR coalesce(contains(lower(tag5), 'love'), false) OR coalesce(contains(lower(tag1), 'summer'), false) OR coalesce(contains(lower(tag2), 'summer'), false) OR coalesce(contains(lower(tag3), 'summer'), false) OR coalesce(contains(lower(tag4), 'summer'), false) OR coalesce(contains(lower(tag5), 'summer'), false) OR coalesce(contains(lower(tag1), 'sunny'), false) OR coalesce(contains(lower(tag2), 'sunny'), false) OR coalesce(contains(lower(tag3), 'sunny'), false) OR coalesce(contains(lower(tag4), 'sunny'), false) OR coalesce(contains(lower(tag5), 'sunny'), false) OR coalesce(contains(lower(tag1), 'upbeat'), false) OR coalesce(contains(lower(tag2), 'upbeat'), false) OR coalesce(contains(lower(tag3), 'upbeat'), false) OR coalesce(contains(lower(tag4), 'upbeat'), false) OR coalesce(contains(lower(tag5), 'upbeat'), false) OR coalesce(contains(lower(tag1), 'pop'), false) OR coalesce(contains(lower(tag2), 'pop'), false) OR coalesce(contains(lower(tag3), 'pop'), false) OR coalesce(contains(lower(tag4), 'pop'), false) OR coalesce(contains(lower(tag5), 'pop'), false) OR coalesce(contains(lower(tag1), 'dance'), false) OR coalesce(contains(lower(tag2), 'dance'), false) OR coalesce(contains(lower(tag3), 'dance'), false) OR coalesce(contains(lower(tag4), 'dance'), false) OR coalesce(contains(lower(tag5), 'dance'), false) OR coalesce(contains(lower(tag1), 'fun'), false) OR coalesce(contains(lower(tag2), 'fun'), false) OR coalesce(contains(lower(tag3), 'fun'), false) OR coalesce(contains(lower(tag4), 'fun'), false) OR coalesce(contains(lower(tag5), 'fun'), false)) AND (coalesce(contains(lower(tag1), 'dance'), false) OR coalesce(contains(lower(tag2), 'dance'), false) OR coalesce(contains(lower(tag3), 'dance'), false) OR coalesce(contains(lower(tag4), 'dance'), false) OR coalesce(contains(lower(tag5), 'dance'), false))
) t WHERE rank <= 10
