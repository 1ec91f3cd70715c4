-- Newest batch overall, without official, saving and tourist rows.
SELECT exchange_rate_name, source_reference, total_bid_price, total_ask_price, processed_at
FROM rate_history
WHERE processed_at = (SELECT max(processed_at) FROM rate_history)
  AND source_reference IS DISTINCT FROM 'BCRA'
  AND coalesce(exchange_rate_name NOT IN ('Tourist Dollar', 'Saving Dollar'), true)
