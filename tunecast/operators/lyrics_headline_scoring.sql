-- Cosine of word vectors (word count x rarity among rows of lyrics) of each run's headlines and lyrics.
WITH total AS (SELECT count(*) AS n FROM track_lyrics),
found AS (
  SELECT word, count(*) AS d FROM (
    SELECT unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(lyrics)), '[\p{L}\p{M}\p{N}]+'))) AS word FROM track_lyrics
  ) w GROUP BY word
),
lines AS (SELECT DISTINCT run_time, region, weather, headline, regexp_extract_all(lower(nfc_normalize(headline)), '[\p{L}\p{M}\p{N}]+') AS words FROM headlines),
tracks AS (
  SELECT run_time, artist, title, regexp_extract_all(lower(nfc_normalize(max(lyrics))), '[\p{L}\p{M}\p{N}]+') AS words
  FROM track_lyrics WHERE lyrics IS NOT NULL GROUP BY run_time, artist, title
),
line_words AS (
  SELECT run_time, headline, t.word, times * (ln((1 + n) / (1 + coalesce(d, 0))) + 1) AS weight
  FROM (SELECT run_time, headline, word, count(*) AS times FROM (SELECT run_time, headline, unnest(words) AS word FROM (SELECT DISTINCT run_time, headline, words FROM lines) l) u GROUP BY ALL) t
  CROSS JOIN total LEFT JOIN found ON t.word = found.word
),
track_words AS (
  SELECT run_time, artist, title, t.word, times * (ln((1 + n) / (1 + d)) + 1) AS weight
  FROM (SELECT run_time, artist, title, word, count(*) AS times FROM (SELECT run_time, artist, title, unnest(words) AS word FROM tracks) u GROUP BY ALL) t
  CROSS JOIN total JOIN found ON t.word = found.word
),
line_sizes AS (SELECT run_time, headline, sqrt(sum(weight * weight)) AS size FROM line_words GROUP BY ALL),
track_sizes AS (SELECT run_time, artist, title, sqrt(sum(weight * weight)) AS size FROM track_words GROUP BY ALL),
shared AS (
  SELECT a.run_time, a.headline, b.artist, b.title, sum(a.weight * b.weight) AS product
  FROM line_words a JOIN track_words b ON a.run_time = b.run_time AND a.word = b.word GROUP BY ALL
)
SELECT l.region, l.weather, t.title AS track_name, t.artist AS artist_name, l.headline, l.run_time,
  CASE WHEN len(l.words) > 0 AND len(t.words) > 0 THEN round(least(coalesce(product / ls.size / ts.size, 0), 1), 6) END AS similarity_to_headline
FROM lines l JOIN tracks t ON l.run_time = t.run_time
LEFT JOIN shared s ON s.run_time = l.run_time AND s.headline = l.headline AND s.artist = t.artist AND s.title = t.title
LEFT JOIN line_sizes ls ON ls.run_time = l.run_time AND ls.headline = l.headline
LEFT JOIN track_sizes ts ON ts.run_time = t.run_time AND ts.artist = t.artist AND ts.title = t.title
