-- A dead letter for every chart entry whose lookup failed.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY artist, title ORDER BY fetched_at DESC NULLS LAST, body DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM info_payloads
  ) x WHERE rn = 1
),
entries AS (
  SELECT page, fetched_at, CAST(i AS INTEGER) AS pos, json_extract_string(tr, '$[' || i || '].artist.name') AS artist,
    json_extract_string(tr, '$[' || i || '].name') AS title
  FROM (SELECT page, fetched_at, tr, unnest(range(CAST(json_array_length(tr) AS BIGINT))) AS i FROM (
    SELECT page, fetched_at, CASE WHEN coalesce(json_valid(body), false) THEN json_extract(body, '$.tracks.track') END AS tr FROM chart_payloads) p
    WHERE json_type(tr) = 'ARRAY') l
),
enriched AS (
  SELECT artist, title,
    (status IS NULL OR body IS NULL OR NOT coalesce(json_valid(body), false)
     OR coalesce(json_type(t) NOT IN ('OBJECT', 'NULL'), false)
     OR coalesce((json_type(json_extract(t, '$.playcount')) IS NOT NULL AND json_type(json_extract(t, '$.playcount')) <> 'NULL' AND NOT regexp_matches(json_extract_string(t, '$.playcount'), '^\s*[+-]?[0-9]+\s*$')), false) OR coalesce((json_type(json_extract(t, '$.listeners')) IS NOT NULL AND json_type(json_extract(t, '$.listeners')) <> 'NULL' AND NOT regexp_matches(json_extract_string(t, '$.listeners'), '^\s*[+-]?[0-9]+\s*$')), false)
     OR coalesce(json_type(json_extract(t, '$.toptags')) NOT IN ('OBJECT', 'NULL'), false)
     OR coalesce(json_type(json_extract(t, '$.toptags.tag')) NOT IN ('ARRAY', 'NULL'), false)
     OR coalesce(list_bool_or(list_transform(json_extract(t, '$.toptags.tag[*]'), lambda e: json_type(e) <> 'OBJECT' OR json_extract_string(e, '$.name') IS NULL)), false)
    ) AS failed,
    coalesce(TRY_CAST(trim(json_extract_string(t, '$.playcount')) AS BIGINT), 0) AS pc,
    coalesce(TRY_CAST(trim(json_extract_string(t, '$.listeners')) AS BIGINT), 0) AS lc,
    json_extract_string(t, '$.toptags.tag[0].name') AS t1,
    json_extract_string(t, '$.toptags.tag[1].name') AS t2,
    json_extract_string(t, '$.toptags.tag[2].name') AS t3,
    json_extract_string(t, '$.toptags.tag[3].name') AS t4,
    json_extract_string(t, '$.toptags.tag[4].name') AS t5
  FROM (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN json_extract(body, '$.track') END AS t FROM latest) x
),
staged AS (
  SELECT e.page, e.fetched_at, e.pos, e.artist, e.title,
    CASE WHEN coalesce(n.failed, true) THEN 0 ELSE n.pc END AS play_cnt, CASE WHEN coalesce(n.failed, true) THEN 0 ELSE n.lc END AS listener_cnt,
    CASE WHEN coalesce(n.failed, true) THEN NULL ELSE n.t1 END AS tag1,
    CASE WHEN coalesce(n.failed, true) THEN NULL ELSE n.t2 END AS tag2,
    CASE WHEN coalesce(n.failed, true) THEN NULL ELSE n.t3 END AS tag3,
    CASE WHEN coalesce(n.failed, true) THEN NULL ELSE n.t4 END AS tag4,
    CASE WHEN coalesce(n.failed, true) THEN NULL ELSE n.t5 END AS tag5,
    coalesce(n.failed, true) AS failed
  FROM entries e LEFT JOIN enriched n ON e.artist = n.artist AND e.title = n.title
)
SELECT artist, title, 'fetch_error' AS reason, fetched_at AS dropped_at FROM staged WHERE failed
