-- Row counts of the three served tables.
SELECT 'weather_hourly' AS table_name, true AS present, count(*) AS row_count FROM weather_hourly
UNION ALL SELECT 'track_catalog', true, count(*) FROM track_catalog
UNION ALL SELECT 'lyrics_scores', true, count(*) FROM lyrics_scores
