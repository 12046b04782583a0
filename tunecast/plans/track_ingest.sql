-- The catalog after the first chart run in fetch order: entries enriched from their latest lookups, then upserted at the run's start.
WITH pages AS (SELECT *, CAST(floor((page - 1) / 3) AS INTEGER) AS win FROM chart_payloads),
marked AS (
  SELECT *, CASE WHEN lag(fetched_at) OVER w IS NULL OR fetched_at - lag(fetched_at) OVER w >= INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS new_s
  FROM pages WINDOW w AS (PARTITION BY win ORDER BY fetched_at)
),
sess AS (SELECT *, sum(new_s) OVER (PARTITION BY win ORDER BY fetched_at ROWS UNBOUNDED PRECEDING) AS sid FROM marked),
runs AS (
  SELECT win, sid, min(fetched_at) AS run_start, CAST(row_number() OVER (ORDER BY min(fetched_at), win) AS INTEGER) AS n
  FROM sess GROUP BY win, sid
),
run_pages AS (SELECT s.page, s.fetched_at, s.body, r.n, r.run_start AS as_of FROM sess s JOIN runs r USING (win, sid) WHERE r.n = 1),
entries AS (
  SELECT n, as_of, json_extract_string(tr, '$[' || i || '].artist.name') AS artist, json_extract_string(tr, '$[' || i || '].name') AS title
  FROM (SELECT n, as_of, tr, unnest(range(CAST(json_array_length(tr) AS BIGINT))) AS i FROM (
    SELECT n, as_of, CASE WHEN coalesce(json_valid(body), false) THEN json_extract(body, '$.tracks.track') END AS tr FROM run_pages) p
    WHERE json_type(tr) = 'ARRAY') l
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY artist, title ORDER BY fetched_at DESC NULLS LAST, body DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM info_payloads
  ) x WHERE rn = 1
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
  SELECT e.n, e.as_of, e.artist, e.title,
    CASE WHEN coalesce(x.failed, true) THEN 0 ELSE x.pc END AS play_cnt, CASE WHEN coalesce(x.failed, true) THEN 0 ELSE x.lc END AS listener_cnt,
    CASE WHEN coalesce(x.failed, true) THEN NULL ELSE x.t1 END AS tag1,
    CASE WHEN coalesce(x.failed, true) THEN NULL ELSE x.t2 END AS tag2,
    CASE WHEN coalesce(x.failed, true) THEN NULL ELSE x.t3 END AS tag3,
    CASE WHEN coalesce(x.failed, true) THEN NULL ELSE x.t4 END AS tag4,
    CASE WHEN coalesce(x.failed, true) THEN NULL ELSE x.t5 END AS tag5
  FROM entries e LEFT JOIN enriched x ON e.artist = x.artist AND e.title = x.title
),
src AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY n, artist, title ORDER BY play_cnt DESC NULLS LAST, listener_cnt DESC NULLS LAST, tag1 DESC NULLS LAST, tag2 DESC NULLS LAST, tag3 DESC NULLS LAST, tag4 DESC NULLS LAST, tag5 DESC NULLS LAST) AS rn
    FROM staged
  ) r WHERE rn = 1
)
SELECT c.artist, c.title,
  CASE WHEN coalesce(c.play_cnt <> s.play_cnt OR c.listener_cnt <> s.listener_cnt, false) THEN s.play_cnt ELSE c.play_cnt END AS play_cnt,
  CASE WHEN coalesce(c.play_cnt <> s.play_cnt OR c.listener_cnt <> s.listener_cnt, false) THEN s.listener_cnt ELSE c.listener_cnt END AS listener_cnt,
  CASE WHEN coalesce(c.play_cnt <> s.play_cnt OR c.listener_cnt <> s.listener_cnt, false) THEN s.tag1 ELSE c.tag1 END AS tag1,
  CASE WHEN coalesce(c.play_cnt <> s.play_cnt OR c.listener_cnt <> s.listener_cnt, false) THEN s.tag2 ELSE c.tag2 END AS tag2,
  CASE WHEN coalesce(c.play_cnt <> s.play_cnt OR c.listener_cnt <> s.listener_cnt, false) THEN s.tag3 ELSE c.tag3 END AS tag3,
  CASE WHEN coalesce(c.play_cnt <> s.play_cnt OR c.listener_cnt <> s.listener_cnt, false) THEN s.tag4 ELSE c.tag4 END AS tag4,
  CASE WHEN coalesce(c.play_cnt <> s.play_cnt OR c.listener_cnt <> s.listener_cnt, false) THEN s.tag5 ELSE c.tag5 END AS tag5,
  CASE WHEN coalesce(c.play_cnt <> s.play_cnt OR c.listener_cnt <> s.listener_cnt, false) THEN s.as_of ELSE c.load_time END AS load_time
FROM track_catalog c LEFT JOIN src s ON c.artist = s.artist AND c.title = s.title
UNION ALL
SELECT v.artist, v.title, v.play_cnt, v.listener_cnt, v.tag1, v.tag2, v.tag3, v.tag4, v.tag5, v.as_of
FROM staged v WHERE v.artist IS NOT NULL AND v.artist <> '' AND v.title IS NOT NULL AND v.title <> '' AND v.play_cnt IS NOT NULL AND v.play_cnt >= 0 AND v.listener_cnt IS NOT NULL AND v.listener_cnt >= 0 AND coalesce(v.tag1, v.tag2, v.tag3, v.tag4, v.tag5) IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM track_catalog c WHERE c.artist = v.artist AND c.title = v.title)
