-- Every RN1 item of every usable response with its cleaned text and number.
WITH usable AS (
  SELECT nx, ny, base_date, base_time, fetched_at, json_extract(body, '$.response.body.items.item') AS items
  FROM forecast_payloads WHERE status = 200 AND coalesce(json_valid(body), false)
    AND json_type(json_extract(body, '$.response.body.items.item')) = 'ARRAY'
),
ex AS (SELECT u.*, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS i FROM usable u),
rn1 AS (SELECT nx, ny, base_date, base_time, fetched_at, CAST(i AS INTEGER) AS pos, json_extract_string(items, '$[' || i || '].fcstValue') AS raw
  FROM ex WHERE json_extract_string(items, '$[' || i || '].category') = 'RN1'),
c AS (SELECT *, CASE WHEN raw IN ('강수없음', '1mm 미만') THEN '0' ELSE regexp_replace(raw, '[^0-9.]', '', 'g') END AS cleaned FROM rn1)
SELECT *, CASE WHEN regexp_matches(cleaned, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(cleaned AS DOUBLE) END AS rn1 FROM c
