-- One album image URL per lookup row: extra-large, then large, else ''.
SELECT artist, title, fetched_at, CASE WHEN (status BETWEEN 200 AND 299 AND coalesce(json_valid(body), false)) THEN coalesce(json_extract_string(list_filter(json_extract(body, '$.track.album.image[*]'), lambda e: json_extract_string(e, '$.size') = 'extralarge' AND coalesce(json_extract_string(e, '$."#text"'), '') <> '')[1], '$."#text"'), json_extract_string(list_filter(json_extract(body, '$.track.album.image[*]'), lambda e: json_extract_string(e, '$.size') = 'large' AND coalesce(json_extract_string(e, '$."#text"'), '') <> '')[1], '$."#text"'), '') ELSE '' END AS image_url FROM info_payloads
