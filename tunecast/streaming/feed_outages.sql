-- Runs of hourly slots for which a cell has responses but no good one.
WITH responses AS (
  SELECT nx, ny, try_strptime(base_date || base_time, '%Y%m%d%H%M') AS slot,
    CASE WHEN status = 200 AND json_valid(body) THEN coalesce(json_type(body, '$.response.body.items.item') = 'ARRAY' AND json_array_length(body, '$.response.body.items.item') > 0, false) ELSE false END AS good
  FROM forecast_payloads WHERE regexp_full_match(base_date, '\d{8}') AND regexp_full_match(base_time, '([01]\d|2[0-3])30')
),
slots AS (SELECT nx, ny, slot, bool_or(good) AS good, count(*) AS responses FROM responses WHERE slot IS NOT NULL GROUP BY ALL),
down AS (SELECT *, slot - to_hours(row_number() OVER (PARTITION BY nx, ny ORDER BY slot)) AS run FROM slots WHERE NOT good)
SELECT nx, ny, min(slot) AS outage_start, max(slot) AS outage_end, count(*) AS slots, sum(responses)::BIGINT AS responses
FROM down GROUP BY nx, ny, run
