-- One alert per reported quote whose gap over the average MEP dollar is above 3%.
SELECT processed_at, exchange_rate_name,
       CAST(printf('%.2f', (total_bid_price / nullif(avg_mep_dollar, 0) - 1) * 100) AS DOUBLE) AS gap_pct
FROM rate_history
WHERE source_reference IS DISTINCT FROM 'BCRA'
  AND coalesce(exchange_rate_name NOT IN ('Tourist Dollar', 'Saving Dollar'), true)
  AND total_bid_price / nullif(avg_mep_dollar, 0) - 1 > 0.03
