-- One alert per reported quote whose bid rose more than 1% since the rate's previous observation.
WITH r AS (
    SELECT exchange_rate_name, processed_at, total_bid_price
    FROM rate_history WHERE source_reference IS DISTINCT FROM 'BCRA'
), obs AS (
    SELECT exchange_rate_name, processed_at, max(total_bid_price) AS tb FROM r GROUP BY ALL
), lagged AS (
    SELECT exchange_rate_name, processed_at,
           lag(tb) OVER (PARTITION BY exchange_rate_name ORDER BY processed_at) AS tb_l
    FROM obs
), c AS (
    SELECT r.processed_at, r.exchange_rate_name, r.total_bid_price, l.tb_l,
           r.total_bid_price / nullif(l.tb_l, 0) - 1 AS ch
    FROM r JOIN lagged l USING (exchange_rate_name, processed_at)
    WHERE coalesce(r.exchange_rate_name NOT IN ('Tourist Dollar', 'Saving Dollar'), true)
)
SELECT processed_at, exchange_rate_name,
       CAST(printf('%.2f', ch * 100) AS DOUBLE) AS rise_pct,
       CAST(printf('%.2f', tb_l) AS DOUBLE) AS previous_bid,
       CAST(printf('%.2f', total_bid_price) AS DOUBLE) AS current_bid
FROM c WHERE ch > 0.01
