-- First three tags and all tags of each catalog row as text.
SELECT artist, title, load_time,
  CASE WHEN len(t) > 0 THEN array_to_string(t[1:3], ' ') ELSE 'N/A' END AS top_tags,
  CASE WHEN len(t) > 0 THEN array_to_string(t, ' ') ELSE 'No Tags' END AS card_tags
FROM (SELECT *, list_filter([tag1, tag2, tag3, tag4, tag5], lambda x: x IS NOT NULL AND regexp_matches(x, '[^ \t\n\r\x0b\x0c]')) AS t FROM track_catalog) c
