-- One row per chart entry of every landed chart page.
WITH p AS (SELECT page, fetched_at, CASE WHEN coalesce(json_valid(body), false) THEN json_extract(body, '$.tracks.track') END AS tr FROM chart_payloads),
l AS (SELECT page, fetched_at, tr, unnest(range(CAST(json_array_length(tr) AS BIGINT))) AS i FROM p WHERE json_type(tr) = 'ARRAY')
SELECT page, fetched_at, CAST(i AS INTEGER) AS pos, json_extract_string(tr, '$[' || i || '].artist.name') AS artist,
  json_extract_string(tr, '$[' || i || '].name') AS title FROM l
