-- Each grid district with the items of its cell's usable responses.
WITH usable AS (
  SELECT nx, ny, base_date, base_time, fetched_at, json_extract(body, '$.response.body.items.item') AS items
  FROM forecast_payloads WHERE status = 200 AND coalesce(json_valid(body), false)
    AND json_type(json_extract(body, '$.response.body.items.item')) = 'ARRAY'
),
exploded AS (
  SELECT u.*, unnest(CASE WHEN json_array_length(items) = 0 THEN [NULL] ELSE range(CAST(json_array_length(items) AS BIGINT)) END) AS i FROM usable u
)
SELECT g.level1, coalesce(g.level2, '') AS level2, e.base_date, e.base_time, e.fetched_at, CAST(e.i AS INTEGER) AS pos,
  json_extract_string(e.items, '$[' || e.i || '].category') AS category, json_extract_string(e.items, '$[' || e.i || '].fcstValue') AS value
FROM grid g JOIN exploded e ON g.nx = e.nx AND g.ny = e.ny
