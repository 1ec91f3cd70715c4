-- High wholesale-gap and MEP-gap flags per non-official quote.
SELECT exchange_rate_name, processed_at,
       total_bid_price / nullif(official_wholesale_dollar, 0) - 1 > 0.45 AS is_high_official_gap,
       total_bid_price / nullif(avg_mep_dollar, 0) - 1 > 0.03 AS is_high_mep_gap
FROM rate_history
WHERE source_reference IS DISTINCT FROM 'BCRA'
