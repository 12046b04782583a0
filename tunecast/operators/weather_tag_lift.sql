-- Plays that tags gained between batches, split over the weather of the hours in between.
WITH valid AS (
  SELECT * FROM track_staging
  WHERE artist <> '' AND title <> '' AND play_cnt >= 0 AND listener_cnt >= 0 AND coalesce(tag1, tag2, tag3, tag4, tag5) IS NOT NULL
),
batches AS (SELECT artist, title, batch_name, max(play_cnt) AS plays FROM valid GROUP BY ALL),
steps AS (
  SELECT *, plays - lag(plays) OVER w AS gain, lag(batch_name) OVER w AS earlier FROM batches WINDOW w AS (PARTITION BY artist, title ORDER BY batch_name)
),
gains AS (
  SELECT artist, title, batch_name, gain, strptime(substr(earlier, 12, 15), '%Y%m%d_%H%M%S') AS since, strptime(substr(batch_name, 12, 15), '%Y%m%d_%H%M%S') AS until
  FROM steps WHERE gain > 0
),
slots AS (
  SELECT date, time, CASE WHEN pty IN (3, 7) THEN 'Snowy' WHEN pty IN (1, 2, 4, 5) AND wsd > 7 THEN 'Stormy' WHEN pty IN (1, 2, 4, 5) THEN 'Rainy' WHEN t1h <= 5 THEN 'Cold' WHEN t1h >= 28 THEN 'Hot' WHEN wsd > 6 THEN 'Windy' WHEN sky IN (3, 4) THEN 'Cloudy' ELSE 'Clear' END AS condition
  FROM (SELECT *, row_number() OVER (PARTITION BY level1, level2, date, time ORDER BY pty, reh, rn1, t1h, wsd, sky) AS rn FROM weather_hourly) s WHERE rn = 1
),
hours AS (SELECT strptime(date || ' ' || time, '%Y-%m-%d %H%M') AS moment, condition, count(*) AS n FROM slots GROUP BY ALL),
spans AS (SELECT DISTINCT since, until FROM gains),
counts AS (SELECT since, until, condition, sum(n) AS n FROM spans JOIN hours ON moment > since AND moment <= until GROUP BY ALL),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY since, until) AS share FROM counts),
tags AS (
  SELECT DISTINCT artist, title, batch_name, lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag
  FROM (SELECT artist, title, batch_name, unnest([tag1, tag2, tag3, tag4, tag5]) AS tag FROM valid) u WHERE regexp_replace(tag, '^\s+|\s+$', '', 'g') <> ''
),
sums AS (
  SELECT condition, tag, count(DISTINCT (artist, title)) AS tracks, sum(gain * share) AS plays
  FROM gains JOIN shares USING (since, until) JOIN tags USING (artist, title, batch_name) GROUP BY condition, tag
)
SELECT condition, tag, tracks, plays,
  (plays / sum(plays) OVER (PARTITION BY condition)) / (sum(plays) OVER (PARTITION BY tag) / sum(plays) OVER ()) AS lift
FROM sums
