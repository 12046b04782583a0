-- The forecast slot each fetch requests.
SELECT nx, ny, base_date, base_time, fetched_at, strftime(fetched_at - INTERVAL 45 MINUTE, '%Y%m%d') AS slot_date,
  strftime(fetched_at - INTERVAL 45 MINUTE, '%H') || '30' AS slot_time, CAST(fetched_at - INTERVAL 45 MINUTE AS DATE) AS slot_day,
  coalesce(strftime(fetched_at - INTERVAL 45 MINUTE, '%Y%m%d') = base_date AND strftime(fetched_at - INTERVAL 45 MINUTE, '%H') || '30' = base_time, false) AS matches_base
FROM forecast_payloads
