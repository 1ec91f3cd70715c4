-- Stored history with the four prices null-filled to 0.0; nothing else changes.
SELECT exchange_rate_token, exchange_rate_name, indicator_description, source_reference,
       coalesce(bid_price, 0.0) AS bid_price, coalesce(total_bid_price, 0.0) AS total_bid_price,
       coalesce(ask_price, 0.0) AS ask_price, coalesce(total_ask_price, 0.0) AS total_ask_price,
       avg_total_bid_price, avg_total_ask_price, official_retailer_dollar,
       official_wholesale_dollar, avg_mep_dollar, updated_at, processed_at
FROM rate_history
