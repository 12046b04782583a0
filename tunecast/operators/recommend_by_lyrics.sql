-- The twenty tracks whose newest lyrics are closest to 'Summer night', with links from their latest lookups.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY artist, title ORDER BY fetched_at DESC NULLS LAST, body DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM info_payloads
  ) x WHERE rn = 1
),
links AS (SELECT artist, title, CASE WHEN (status BETWEEN 200 AND 299 AND coalesce(json_valid(body), false)) THEN coalesce(json_extract_string(list_filter(json_extract(body, '$.track.album.image[*]'), lambda e: json_extract_string(e, '$.size') = 'extralarge' AND coalesce(json_extract_string(e, '$."#text"'), '') <> '')[1], '$."#text"'), json_extract_string(list_filter(json_extract(body, '$.track.album.image[*]'), lambda e: json_extract_string(e, '$.size') = 'large' AND coalesce(json_extract_string(e, '$."#text"'), '') <> '')[1], '$."#text"'), '') ELSE '' END AS image_url, CASE WHEN (status BETWEEN 200 AND 299 AND coalesce(json_valid(body), false)) THEN coalesce(json_extract_string(body, '$.track.artist.url'), '') ELSE '' END AS artist_url, CASE WHEN (status BETWEEN 200 AND 299 AND coalesce(json_valid(body), false)) THEN coalesce(json_extract_string(body, '$.track.url'), '') ELSE '' END AS track_url FROM latest),
total AS (SELECT count(*) AS n FROM track_lyrics),
found AS (
  SELECT word, count(*) AS d FROM (
    SELECT unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(lyrics)), '[\p{L}\p{M}\p{N}]+'))) AS word FROM track_lyrics
  ) w GROUP BY word
),
asked AS (
  SELECT q.word, ln((1 + n) / (1 + coalesce(d, 0))) + 1 AS weight
  FROM (VALUES ('summer'), ('night')) q(word) CROSS JOIN total LEFT JOIN found ON q.word = found.word
),
newest AS (
  SELECT artist, title, lyrics FROM (
    SELECT *, row_number() OVER (PARTITION BY artist, title ORDER BY run_time DESC, lyrics DESC) AS rn FROM track_lyrics WHERE lyrics IS NOT NULL
  ) x WHERE rn = 1
),
track_words AS (
  SELECT artist, title, t.word, times * (ln((1 + n) / (1 + d)) + 1) AS weight
  FROM (SELECT artist, title, word, count(*) AS times FROM (SELECT artist, title, unnest(regexp_extract_all(lower(nfc_normalize(lyrics)), '[\p{L}\p{M}\p{N}]+')) AS word FROM newest) u GROUP BY ALL) t
  CROSS JOIN total JOIN found ON t.word = found.word
),
scores AS (
  SELECT artist, title, round(sum(t.weight * coalesce(a.weight, 0)) / sqrt(sum(t.weight * t.weight)) / (SELECT sqrt(sum(weight * weight)) FROM asked), 6) AS similarity
  FROM track_words t LEFT JOIN asked a ON t.word = a.word GROUP BY artist, title
),
best AS (
  SELECT row_number() OVER (ORDER BY similarity DESC, artist, title) AS rank, * FROM scores WHERE similarity > 0 ORDER BY rank LIMIT 20
)
SELECT b.rank, b.artist, b.title, b.similarity, coalesce(l.image_url, '') AS image_url, coalesce(l.artist_url, '') AS artist_url, coalesce(l.track_url, '') AS track_url
FROM best b LEFT JOIN links l ON b.artist = l.artist AND b.title = l.title
