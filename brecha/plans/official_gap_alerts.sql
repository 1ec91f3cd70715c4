-- One alert per reported quote whose gap over the official wholesale rate is above 45%.
SELECT processed_at, exchange_rate_name,
       CAST(printf('%.2f', (total_bid_price / nullif(official_wholesale_dollar, 0) - 1) * 100) AS DOUBLE) AS gap_pct
FROM rate_history
WHERE source_reference IS DISTINCT FROM 'BCRA'
  AND coalesce(exchange_rate_name NOT IN ('Tourist Dollar', 'Saving Dollar'), true)
  AND total_bid_price / nullif(official_wholesale_dollar, 0) - 1 > 0.45
