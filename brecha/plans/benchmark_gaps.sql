-- Gaps of each non-official quote over the stored benchmarks of its batch.
SELECT exchange_rate_name, processed_at,
       total_bid_price / nullif(official_retailer_dollar, 0) - 1 AS gap_over_official_retailer_exchange_rate,
       total_bid_price / nullif(official_wholesale_dollar, 0) - 1 AS gap_over_official_wholesale_exchange_rate,
       total_bid_price / nullif(avg_mep_dollar, 0) - 1 AS gap_over_mep_exchange_rate
FROM rate_history
WHERE source_reference IS DISTINCT FROM 'BCRA'
