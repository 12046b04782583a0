-- Each region's lyrics chart with repeated tracks removed and renumbered.
WITH chart AS (SELECT * FROM (
  SELECT CAST(row_number() OVER (PARTITION BY region ORDER BY similarity_to_headline DESC NULLS LAST, track_name ASC NULLS LAST, artist_name ASC NULLS LAST, run_time ASC NULLS LAST, weather ASC NULLS LAST, album_title ASC NULLS LAST, album_image_url ASC NULLS LAST, album_url ASC NULLS LAST, track_url ASC NULLS LAST, listeners ASC NULLS LAST, playcount ASC NULLS LAST, headline ASC NULLS LAST) AS INTEGER) AS rank, region, weather, track_name, album_title, artist_name, album_image_url, album_url, track_url, listeners, playcount, headline, run_time, similarity_to_headline FROM lyrics_scores
) t WHERE rank <= 100),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY region, track_name, artist_name ORDER BY rank) AS k FROM chart) b WHERE k = 1
)
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY rank) AS INTEGER) AS pos, rank AS old_rank, weather, track_name, album_title, artist_name, album_image_url, album_url, track_url, listeners, playcount, headline, run_time, similarity_to_headline FROM best
