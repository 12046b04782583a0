-- Sorted districts of the first province.
SELECT CAST(row_number() OVER (ORDER BY level2 ASC NULLS LAST) AS INTEGER) AS pos, level2 FROM (
  SELECT DISTINCT level2 FROM weather_hourly WHERE level1 = (SELECT min(level1) FROM weather_hourly)
) d
