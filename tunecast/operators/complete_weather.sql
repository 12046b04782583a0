-- Every grid district and hour, from the district itself or else the nearest one that has the hour.
WITH cells AS (SELECT DISTINCT level1, coalesce(level2, '') AS level2, nx, ny FROM grid),
places AS (SELECT DISTINCT level1, level2 FROM cells),
have AS (
  SELECT * FROM (
    SELECT level1, coalesce(level2, '') AS level2, date, time, pty, reh, rn1, t1h, wsd, sky,
      row_number() OVER (PARTITION BY level1, coalesce(level2, ''), date, time ORDER BY pty, reh, rn1, t1h, wsd, sky) AS rn
    FROM weather_hourly WHERE regexp_full_match(time, '([01][0-9]|2[0-3])30')
  ) w SEMI JOIN places USING (level1, level2) WHERE rn = 1
),
wanted AS (SELECT p.*, h.date, h.time FROM places p CROSS JOIN (SELECT DISTINCT date, time FROM have) h),
missing AS (SELECT * FROM wanted ANTI JOIN have USING (level1, level2, date, time)),
distances AS (
  SELECT a.level1, a.level2, b.level1 AS source_level1, b.level2 AS source_level2, min(sqrt((a.nx - b.nx) ** 2 + (a.ny - b.ny) ** 2)) AS distance
  FROM (SELECT * FROM cells SEMI JOIN missing USING (level1, level2)) a CROSS JOIN cells b GROUP BY ALL
),
filled AS (
  SELECT m.level1, m.level2, m.date, m.time, h.pty, h.reh, h.rn1, h.t1h, h.wsd, h.sky, source_level1, source_level2, distance,
    row_number() OVER (PARTITION BY m.level1, m.level2, m.date, m.time ORDER BY distance, source_level1, source_level2) AS place
  FROM missing m JOIN distances d USING (level1, level2)
  JOIN have h ON h.level1 = source_level1 AND h.level2 = source_level2 AND h.date = m.date AND h.time = m.time
),
rows AS (
  SELECT level1, level2, date, time, pty, reh, rn1, t1h, wsd, sky, level1 AS source_level1, level2 AS source_level2, 0.0::DOUBLE AS distance FROM have
  UNION ALL SELECT * EXCLUDE (place) FROM filled WHERE place = 1
)
SELECT level1, level2, date, time, pty, reh, rn1, t1h, wsd, sky,
  CASE WHEN pty IN (3, 7) THEN 'Snowy' WHEN pty IN (1, 2, 4, 5) AND wsd > 7 THEN 'Stormy' WHEN pty IN (1, 2, 4, 5) THEN 'Rainy' WHEN t1h <= 5 THEN 'Cold' WHEN t1h >= 28 THEN 'Hot' WHEN wsd > 6 THEN 'Windy' WHEN sky IN (3, 4) THEN 'Cloudy' ELSE 'Clear' END AS weather_condition,
  source_level1, source_level2, distance
FROM rows
