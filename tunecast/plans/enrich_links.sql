-- Every catalog row with links from its latest lookup.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY artist, title ORDER BY fetched_at DESC NULLS LAST, body DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM info_payloads
  ) x WHERE rn = 1
),
links AS (SELECT artist, title, CASE WHEN (status BETWEEN 200 AND 299 AND coalesce(json_valid(body), false)) THEN coalesce(json_extract_string(list_filter(json_extract(body, '$.track.album.image[*]'), lambda e: json_extract_string(e, '$.size') = 'extralarge' AND coalesce(json_extract_string(e, '$."#text"'), '') <> '')[1], '$."#text"'), json_extract_string(list_filter(json_extract(body, '$.track.album.image[*]'), lambda e: json_extract_string(e, '$.size') = 'large' AND coalesce(json_extract_string(e, '$."#text"'), '') <> '')[1], '$."#text"'), '') ELSE '' END AS image_url, CASE WHEN (status BETWEEN 200 AND 299 AND coalesce(json_valid(body), false)) THEN coalesce(json_extract_string(body, '$.track.artist.url'), '') ELSE '' END AS artist_url, CASE WHEN (status BETWEEN 200 AND 299 AND coalesce(json_valid(body), false)) THEN coalesce(json_extract_string(body, '$.track.url'), '') ELSE '' END AS track_url FROM latest)
SELECT c.*, coalesce(l.image_url, '') AS image_url, coalesce(l.artist_url, '') AS artist_url, coalesce(l.track_url, '') AS track_url
FROM track_catalog c LEFT JOIN links l ON c.artist = l.artist AND c.title = l.title
