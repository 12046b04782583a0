-- Tag sets that many tracks have in full, built up tag by tag from frequent ones.
WITH RECURSIVE tagged AS (
  SELECT DISTINCT artist, title, lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag
  FROM (SELECT artist, title, unnest([tag1, tag2, tag3, tag4, tag5]) AS tag FROM track_catalog) u
  WHERE regexp_replace(tag, '^\s+|\s+$', '', 'g') <> ''
),
least AS (SELECT greatest(2, 0.005 * count(DISTINCT (artist, title))) AS n FROM tagged),
tracks AS (SELECT artist, title, list(tag ORDER BY tag) AS tags FROM tagged GROUP BY ALL),
sets AS (
  SELECT [tag] AS tags, count(*) AS tracks FROM tagged GROUP BY tag HAVING count(*) >= (SELECT n FROM least)
  UNION ALL
  SELECT longer AS tags, count(*) AS tracks FROM (
    SELECT list_append(s.tags, g.tag) AS longer FROM sets s JOIN tracks t ON list_has_all(t.tags, s.tags)
    JOIN tagged g ON g.artist = t.artist AND g.title = t.title AND g.tag > s.tags[-1]
  ) x GROUP BY longer HAVING count(*) >= (SELECT n FROM least)
),
keywords(condition, words) AS (VALUES
  ('Clear', ['happy', 'love', 'summer', 'sunny', 'upbeat', 'pop', 'dance', 'fun']),
  ('Cloudy', ['indie', 'alternative', 'mellow', 'chill', 'folk', 'soft rock']),
  ('Cold', ['dark pop', 'coldwave', 'gothic', 'darkwave']),
  ('Hot', ['tropical house', 'reggaeton', 'latin pop', 'dancehall']),
  ('Rainy', ['sad song', 'heartbreak', 'ballad', 'melancholic']),
  ('Snowy', ['christmas', 'winter', 'dreamy', 'ethereal']),
  ('Stormy', ['metal', 'hardcore', 'emo', 'punk', 'aggressive']),
  ('Windy', ['jazz', 'instrumental', 'smooth', 'airy', 'ambient'])
),
listed AS (SELECT condition, unnest(words) AS word FROM keywords)
SELECT tags, tracks,
  coalesce((SELECT list(DISTINCT condition ORDER BY condition) FROM listed WHERE contains(array_to_string(tags, chr(1)), word)), []) AS conditions,
  coalesce((SELECT list(tag ORDER BY tag) FROM (SELECT unnest(tags) AS tag) u WHERE NOT EXISTS (SELECT 1 FROM listed WHERE contains(tag, word))), []) AS unlisted
FROM sets WHERE len(tags) > 1
