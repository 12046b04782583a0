-- The top hundred catalog rows by plays, with tag lists and links.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY artist, title ORDER BY fetched_at DESC NULLS LAST, body DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM info_payloads
  ) x WHERE rn = 1
),
links AS (SELECT artist, title, CASE WHEN (status BETWEEN 200 AND 299 AND coalesce(json_valid(body), false)) THEN coalesce(json_extract_string(list_filter(json_extract(body, '$.track.album.image[*]'), lambda e: json_extract_string(e, '$.size') = 'extralarge' AND coalesce(json_extract_string(e, '$."#text"'), '') <> '')[1], '$."#text"'), json_extract_string(list_filter(json_extract(body, '$.track.album.image[*]'), lambda e: json_extract_string(e, '$.size') = 'large' AND coalesce(json_extract_string(e, '$."#text"'), '') <> '')[1], '$."#text"'), '') ELSE '' END AS image_url, CASE WHEN (status BETWEEN 200 AND 299 AND coalesce(json_valid(body), false)) THEN coalesce(json_extract_string(body, '$.track.artist.url'), '') ELSE '' END AS artist_url, CASE WHEN (status BETWEEN 200 AND 299 AND coalesce(json_valid(body), false)) THEN coalesce(json_extract_string(body, '$.track.url'), '') ELSE '' END AS track_url FROM latest),
top AS (SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY play_cnt DESC NULLS LAST, listener_cnt DESC NULLS LAST, artist ASC NULLS LAST, title ASC NULLS LAST, tag1 ASC NULLS LAST, tag2 ASC NULLS LAST, tag3 ASC NULLS LAST, tag4 ASC NULLS LAST, tag5 ASC NULLS LAST) AS INTEGER) AS rank, * FROM track_catalog) t WHERE rank <= 100),
chart AS (
  SELECT t.rank, t.artist, t.title, t.play_cnt, t.listener_cnt, list_filter([tag1, tag2, tag3, tag4, tag5], lambda x: x IS NOT NULL AND regexp_matches(x, '[^ \t\n\r\x0b\x0c]')) AS tags,
    coalesce(l.image_url, '') AS image_url, coalesce(l.artist_url, '') AS artist_url, coalesce(l.track_url, '') AS track_url
  FROM top t LEFT JOIN links l ON t.artist = l.artist AND t.title = l.title
)
SELECT * FROM chart
