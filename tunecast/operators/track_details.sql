-- One detail record per looked-up track, from its latest lookup.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY artist, title ORDER BY fetched_at DESC NULLS LAST, body DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM info_payloads
  ) x WHERE rn = 1
)
SELECT artist, title, coalesce(json_extract_string(t, '$.album.title'), 'N/A') AS album,
  coalesce(json_extract_string(list_filter(json_extract(t, '$.album.image[*]'), lambda e: json_extract_string(e, '$.size') = 'large')[1], '$."#text"'), 'N/A') AS cover,
  coalesce(json_extract_string(t, '$.playcount'), 'N/A') AS playcount, coalesce(json_extract_string(t, '$.listeners'), 'N/A') AS listeners,
  CASE WHEN TRY_CAST(trim(json_extract_string(t, '$.duration')) AS DOUBLE) IS NOT NULL AND TRY_CAST(trim(json_extract_string(t, '$.duration')) AS DOUBLE) <> 0 THEN CAST(printf('%.2f', TRY_CAST(trim(json_extract_string(t, '$.duration')) AS DOUBLE) / 60000) AS DOUBLE) END AS minutes,
  coalesce(json_extract_string(t, '$.artist.url'), 'N/A') AS artist_url,
  coalesce(array_to_string(list_transform(json_extract(t, '$.toptags.tag[*]')[1:5], lambda e: json_extract_string(e, '$.name')), ', '), '') AS tags,
  CASE WHEN coalesce(split_part(json_extract_string(t, '$.wiki.summary'), '<a', 1), '') <> '' THEN substr(regexp_replace(split_part(json_extract_string(t, '$.wiki.summary'), '<a', 1), '^\s+|\s+$', '', 'g'), 1, 200) || '...' END AS description
FROM (SELECT *, CASE WHEN status = 200 AND coalesce(json_valid(body), false) THEN json_extract(body, '$.track') END AS t FROM latest) x
