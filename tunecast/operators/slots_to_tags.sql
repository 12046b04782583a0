-- Each catalog row's non-blank tag slots as one list.
SELECT artist, title, load_time, list_filter([tag1, tag2, tag3, tag4, tag5], lambda x: x IS NOT NULL AND regexp_matches(x, '[^ \t\n\r\x0b\x0c]')) AS tags FROM track_catalog
