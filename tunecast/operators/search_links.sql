-- Percent-encoded listening-search links for every lyrics row.
SELECT region, track_name, artist_name, run_time,
  'https://www.youtube.com/results?search_query=' || replace(url_encode(artist_name), '%2F', '/') || '+' || replace(url_encode(track_name), '%2F', '/') AS youtube_url,
  'https://open.spotify.com/search/' || replace(url_encode(artist_name), '%2F', '/') || '%20' || replace(url_encode(track_name), '%2F', '/') AS spotify_url
FROM lyrics_scores
