-- Each rate's most recent stored observation, with its gap over the stored wholesale benchmark.
WITH r AS (
    SELECT exchange_rate_name, source_reference, total_bid_price, total_ask_price,
           total_bid_price / nullif(official_wholesale_dollar, 0) - 1 AS gap_over_official_wholesale_exchange_rate,
           processed_at,
           row_number() OVER (PARTITION BY exchange_rate_name
                              ORDER BY processed_at DESC, total_bid_price DESC, total_ask_price DESC) AS rn
    FROM rate_history WHERE source_reference IS DISTINCT FROM 'BCRA'
)
SELECT exchange_rate_name, source_reference, total_bid_price, total_ask_price,
       gap_over_official_wholesale_exchange_rate, processed_at
FROM r WHERE rn = 1
