-- Every grid line and forecast hour, from the response issued last that covers the hour.
WITH usable AS (
  SELECT row_number() OVER () AS id, nx, ny, try_strptime(base_date || base_time, '%Y%m%d%H%M') AS issued_at, fetched_at, body, unnest(json_extract(body, '$.response.body.items.item[*]')) AS item, generate_subscripts(json_extract(body, '$.response.body.items.item[*]'), 1) AS pos
  FROM forecast_payloads WHERE status = 200 AND CASE WHEN coalesce(json_valid(body), false) THEN json_type(body, '$.response.body.items.item') = 'ARRAY' ELSE false END
),
items AS (
  SELECT *, try_strptime(json_extract_string(item, '$.fcstDate') || json_extract_string(item, '$.fcstTime'), '%Y%m%d%H%M') AS forecast_time,
    json_extract_string(item, '$.category') AS category, json_extract_string(item, '$.fcstValue') AS value FROM usable
),
wide AS (
  SELECT id, nx, ny, issued_at, fetched_at, body, forecast_time,
    arg_max(value, pos) FILTER (category = 'PTY') AS pty,
    arg_max(value, pos) FILTER (category = 'REH') AS reh,
    CASE WHEN arg_max(value, pos) FILTER (category = 'RN1') IN ('강수없음', '1mm 미만') THEN '0' ELSE regexp_replace(arg_max(value, pos) FILTER (category = 'RN1'), '[^0-9.]', '', 'g') END AS rn1,
    arg_max(value, pos) FILTER (category = 'T1H') AS t1h,
    arg_max(value, pos) FILTER (category = 'WSD') AS wsd,
    arg_max(value, pos) FILTER (category = 'SKY') AS sky
  FROM items WHERE forecast_time IS NOT NULL AND issued_at IS NOT NULL AND category IN ('PTY', 'REH', 'RN1', 'T1H', 'WSD', 'SKY') GROUP BY ALL
),
typed AS (
  SELECT * FROM (SELECT nx, ny, issued_at, fetched_at, body, forecast_time,
    CASE WHEN pty IS NULL THEN -1 ELSE CASE WHEN regexp_matches(pty, '^[+-]?[0-9]+$') THEN TRY_CAST(pty AS INTEGER) END END AS pty,
    CASE WHEN reh IS NULL THEN -1 ELSE CASE WHEN regexp_matches(reh, '^[+-]?[0-9]+$') THEN TRY_CAST(reh AS INTEGER) END END AS reh,
    CASE WHEN rn1 IS NULL THEN -1.0 ELSE CASE WHEN regexp_matches(rn1, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(rn1 AS DOUBLE) END END AS rn1,
    CASE WHEN t1h IS NULL THEN -1.0 ELSE CASE WHEN regexp_matches(t1h, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(t1h AS DOUBLE) END END AS t1h,
    CASE WHEN wsd IS NULL THEN -1.0 ELSE CASE WHEN regexp_matches(wsd, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(wsd AS DOUBLE) END END AS wsd,
    CASE WHEN sky IS NULL THEN -1 ELSE CASE WHEN regexp_matches(sky, '^[+-]?[0-9]+$') THEN TRY_CAST(sky AS INTEGER) END END AS sky
  FROM wide) t WHERE pty IS NOT NULL AND reh IS NOT NULL AND rn1 IS NOT NULL AND t1h IS NOT NULL AND wsd IS NOT NULL AND sky IS NOT NULL
),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nx, ny, forecast_time ORDER BY issued_at DESC, fetched_at DESC, body DESC) AS rn FROM typed) r WHERE rn = 1)
SELECT g.level1, g.level2, nx, ny, forecast_time, issued_at, pty, reh, rn1, t1h, wsd, sky,
  CASE WHEN pty IN (3, 7) THEN 'Snowy' WHEN pty IN (1, 2, 4, 5) AND wsd > 7 THEN 'Stormy' WHEN pty IN (1, 2, 4, 5) THEN 'Rainy' WHEN t1h <= 5 THEN 'Cold' WHEN t1h >= 28 THEN 'Hot' WHEN wsd > 6 THEN 'Windy' WHEN sky IN (3, 4) THEN 'Cloudy' ELSE 'Clear' END AS weather_condition
FROM (SELECT DISTINCT level1, coalesce(level2, '') AS level2, nx, ny FROM grid) g JOIN newest USING (nx, ny)
