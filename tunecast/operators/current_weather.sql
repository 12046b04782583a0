-- The latest row and condition of every district.
SELECT level1, level2, date, time, CASE WHEN pty IN (3, 7) THEN 'Snowy' WHEN pty IN (1, 2, 4, 5) AND wsd > 7 THEN 'Stormy' WHEN pty IN (1, 2, 4, 5) THEN 'Rainy' WHEN t1h <= 5 THEN 'Cold' WHEN t1h >= 28 THEN 'Hot' WHEN wsd > 6 THEN 'Windy' WHEN sky IN (3, 4) THEN 'Cloudy' ELSE 'Clear' END AS description, t1h AS temperature, reh AS humidity, rn1 AS precipitation, pty, wsd, sky
FROM (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY level1, level2 ORDER BY date DESC, time DESC, pty, reh, rn1, t1h, wsd, sky) AS rn
  FROM weather_hourly 
) l WHERE rn = 1) x
