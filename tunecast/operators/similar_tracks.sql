-- For every track the ten others with the greatest weighted overlap of tags.
WITH tagged AS (
  SELECT DISTINCT artist, title, lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag
  FROM (SELECT artist, title, unnest([tag1, tag2, tag3, tag4, tag5]) AS tag FROM track_catalog) u
  WHERE regexp_replace(tag, '^\s+|\s+$', '', 'g') <> ''
),
weights AS (SELECT tag, ln(1 + (SELECT count(DISTINCT (artist, title)) FROM tagged) / count(*)) AS weight FROM tagged GROUP BY tag),
totals AS (SELECT artist, title, sum(weight) AS total FROM tagged JOIN weights USING (tag) GROUP BY ALL),
shared AS (
  SELECT a.artist, a.title, b.artist AS similar_artist, b.title AS similar_title, sum(weight) AS common
  FROM tagged a JOIN tagged b USING (tag) JOIN weights USING (tag) WHERE (a.artist, a.title) <> (b.artist, b.title) GROUP BY ALL
),
scored AS (
  SELECT s.artist, s.title, similar_artist, similar_title, round(common / (t.total + o.total - common), 6) AS similarity
  FROM shared s JOIN totals t ON t.artist = s.artist AND t.title = s.title JOIN totals o ON o.artist = similar_artist AND o.title = similar_title
)
SELECT artist, title, rank, similar_artist, similar_title, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY artist, title ORDER BY similarity DESC, similar_artist, similar_title) AS rank FROM scored
) r WHERE rank <= 10
