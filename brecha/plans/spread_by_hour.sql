-- Mean and median spread per crypto venue, month and local hour.
WITH s AS (
    SELECT DISTINCT * FROM rate_history
    WHERE source_reference = 'Criptoya - Cripto' AND total_bid_price <> 0 AND total_ask_price <> 0
)
SELECT exchange_rate_name, CAST(date_trunc('month', processed_at) AS DATE) AS month,
       CAST(hour(processed_at) AS INTEGER) AS hour, count(*) AS quotes,
       avg(total_ask_price / total_bid_price - 1) AS mean_spread, median(total_ask_price / total_bid_price - 1) AS median_spread
FROM s GROUP BY ALL
