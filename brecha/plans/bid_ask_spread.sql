-- Relative bid-ask spread of each non-official quote.
SELECT exchange_rate_name, processed_at, total_ask_price / nullif(total_bid_price, 0) - 1 AS spread
FROM rate_history
WHERE source_reference IS DISTINCT FROM 'BCRA'
