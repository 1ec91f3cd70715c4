-- Distinct rows of the stored history over all 15 columns.
SELECT DISTINCT exchange_rate_token, exchange_rate_name, indicator_description, source_reference,
       bid_price, total_bid_price, ask_price, total_ask_price, avg_total_bid_price,
       avg_total_ask_price, official_retailer_dollar, official_wholesale_dollar, avg_mep_dollar,
       updated_at, processed_at
FROM rate_history
