-- Tracks with equal or nearly equal forms, joined into groups, each with its most frequent spelling.
WITH RECURSIVE counted AS (
  SELECT artist, title, count(*) AS rows FROM (
    SELECT artist, title FROM track_catalog UNION ALL SELECT artist, title FROM track_staging
    UNION ALL SELECT artist, title FROM info_payloads UNION ALL SELECT artist, title FROM track_lyrics
  ) t WHERE artist IS NOT NULL AND title IS NOT NULL GROUP BY ALL
),
plain AS (
  SELECT *, regexp_replace(lower(strip_accents(artist)), '[^\p{L}\p{Nd}]', '', 'g') AS a,
    regexp_replace(regexp_replace(lower(strip_accents(title)), '(\(feat\.| - remastered).*', '', 's'), '[^\p{L}\p{Nd}]', '', 'g') AS t FROM counted
),
tracks AS (SELECT artist, title, rows, CASE WHEN a = '' THEN artist ELSE a END AS artist_form, CASE WHEN t = '' THEN title ELSE t END AS title_form FROM plain),
forms AS (SELECT artist_form, title_form, row_number() OVER (ORDER BY artist_form, title_form) AS id FROM (SELECT DISTINCT artist_form, title_form FROM tracks) f),
links AS (
  SELECT a.id AS a, b.id AS b FROM forms a JOIN forms b ON a.artist_form = b.artist_form AND a.id <> b.id
  WHERE length(a.title_form) >= 5 AND length(b.title_form) >= 5
    AND regexp_replace(a.title_form, '[^\p{Nd}]', '', 'g') = regexp_replace(b.title_form, '[^\p{Nd}]', '', 'g') AND levenshtein(a.title_form, b.title_form) = 1
),
reached(id, other) AS (SELECT id, id FROM forms UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other),
parts AS (SELECT id, min(other) AS part FROM reached GROUP BY id),
grouped AS (SELECT t.*, part FROM tracks t JOIN forms f USING (artist_form, title_form) JOIN parts p ON p.id = f.id)
SELECT artist, title, first_value(artist) OVER w AS main_artist, first_value(title) OVER w AS main_title, count(*) OVER (PARTITION BY part) AS spellings
FROM grouped WINDOW w AS (PARTITION BY part ORDER BY rows DESC, artist, title)
