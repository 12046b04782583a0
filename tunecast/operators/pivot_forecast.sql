-- Six measure texts per usable forecast response; the last item per category wins.
WITH usable AS (
  SELECT nx, ny, base_date, base_time, fetched_at, json_extract(body, '$.response.body.items.item') AS items
  FROM forecast_payloads WHERE status = 200 AND coalesce(json_valid(body), false)
    AND json_type(json_extract(body, '$.response.body.items.item')) = 'ARRAY'
),
wide AS (
  SELECT nx, ny, base_date, base_time, fetched_at,
    json_extract_string(list_filter(json_extract(items, '$[*]'), lambda e: json_extract_string(e, '$.category') = 'PTY')[-1], '$.fcstValue') AS pty,
    json_extract_string(list_filter(json_extract(items, '$[*]'), lambda e: json_extract_string(e, '$.category') = 'REH')[-1], '$.fcstValue') AS reh,
    CASE WHEN json_extract_string(list_filter(json_extract(items, '$[*]'), lambda e: json_extract_string(e, '$.category') = 'RN1')[-1], '$.fcstValue') IN ('강수없음', '1mm 미만') THEN '0' ELSE regexp_replace(json_extract_string(list_filter(json_extract(items, '$[*]'), lambda e: json_extract_string(e, '$.category') = 'RN1')[-1], '$.fcstValue'), '[^0-9.]', '', 'g') END AS rn1,
    json_extract_string(list_filter(json_extract(items, '$[*]'), lambda e: json_extract_string(e, '$.category') = 'T1H')[-1], '$.fcstValue') AS t1h,
    json_extract_string(list_filter(json_extract(items, '$[*]'), lambda e: json_extract_string(e, '$.category') = 'WSD')[-1], '$.fcstValue') AS wsd,
    json_extract_string(list_filter(json_extract(items, '$[*]'), lambda e: json_extract_string(e, '$.category') = 'SKY')[-1], '$.fcstValue') AS sky
  FROM usable
)
SELECT * FROM wide
