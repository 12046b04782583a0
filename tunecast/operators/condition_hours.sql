-- Distinct district slots and districts per province, day and condition.
WITH slots AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY level1, level2, date, time ORDER BY pty, reh, rn1, t1h, wsd, sky) AS rn FROM weather_hourly
  ) s WHERE rn = 1
)
SELECT level1, date, CASE WHEN pty IN (3, 7) THEN 'Snowy' WHEN pty IN (1, 2, 4, 5) AND wsd > 7 THEN 'Stormy' WHEN pty IN (1, 2, 4, 5) THEN 'Rainy' WHEN t1h <= 5 THEN 'Cold' WHEN t1h >= 28 THEN 'Hot' WHEN wsd > 6 THEN 'Windy' WHEN sky IN (3, 4) THEN 'Cloudy' ELSE 'Clear' END AS condition, count(*) AS slots, count(DISTINCT coalesce(level2, chr(1) || 'null')) AS districts
FROM slots GROUP BY ALL
