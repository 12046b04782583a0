-- Exact number of different artists per weather.
SELECT weather, count(DISTINCT artist_name) AS artists FROM lyrics_scores
WHERE run_time IS NOT NULL AND weather IS NOT NULL AND artist_name IS NOT NULL GROUP BY weather
