-- Previous observation of the same rate: greatest bid and gaps at the rate's previous batch.
WITH r AS (
    SELECT exchange_rate_name, processed_at, total_bid_price,
           total_bid_price / nullif(official_wholesale_dollar, 0) - 1 AS gw,
           total_bid_price / nullif(avg_mep_dollar, 0) - 1 AS gm
    FROM rate_history
    WHERE source_reference IS DISTINCT FROM 'BCRA'
), obs AS (
    SELECT exchange_rate_name, processed_at, max(total_bid_price) AS tb, max(gw) AS gw, max(gm) AS gm
    FROM r GROUP BY exchange_rate_name, processed_at
), lagged AS (
    SELECT exchange_rate_name, processed_at,
           lag(tb) OVER w AS total_bid_price_lagged,
           lag(gw) OVER w AS gap_over_official_wholesale_exchange_rate_lagged,
           lag(gm) OVER w AS gap_over_mep_exchange_rate_lagged
    FROM obs WINDOW w AS (PARTITION BY exchange_rate_name ORDER BY processed_at)
)
SELECT r.exchange_rate_name, r.processed_at, l.total_bid_price_lagged,
       l.gap_over_official_wholesale_exchange_rate_lagged, l.gap_over_mep_exchange_rate_lagged
FROM r JOIN lagged l
  ON r.exchange_rate_name IS NOT DISTINCT FROM l.exchange_rate_name AND r.processed_at = l.processed_at
