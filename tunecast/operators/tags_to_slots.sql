-- Five tag slots from each lookup's tag list.
SELECT artist, title, fetched_at, json_extract_string(body, '$.track.toptags.tag[0].name') AS tag1, json_extract_string(body, '$.track.toptags.tag[1].name') AS tag2, json_extract_string(body, '$.track.toptags.tag[2].name') AS tag3, json_extract_string(body, '$.track.toptags.tag[3].name') AS tag4, json_extract_string(body, '$.track.toptags.tag[4].name') AS tag5
FROM info_payloads WHERE coalesce(json_valid(body), false) AND json_type(json_extract(body, '$.track.toptags.tag')) = 'ARRAY'
