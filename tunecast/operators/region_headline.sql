-- Each region's headline and weather from its most similar row.
SELECT region, headline, weather, run_time, similarity_to_headline FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY similarity_to_headline DESC NULLS LAST, track_name ASC NULLS LAST, artist_name ASC NULLS LAST, run_time ASC NULLS LAST, weather ASC NULLS LAST, album_title ASC NULLS LAST, album_image_url ASC NULLS LAST, album_url ASC NULLS LAST, track_url ASC NULLS LAST, listeners ASC NULLS LAST, playcount ASC NULLS LAST, headline ASC NULLS LAST) AS rn FROM lyrics_scores
) t WHERE rn = 1
