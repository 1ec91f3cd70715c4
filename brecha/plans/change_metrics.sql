-- Relative change against the previous observation, and the rise flags.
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
    SELECT exchange_rate_name, processed_at, lag(tb) OVER w AS tb_l, lag(gw) OVER w AS gw_l, lag(gm) OVER w AS gm_l
    FROM obs WINDOW w AS (PARTITION BY exchange_rate_name ORDER BY processed_at)
), c AS (
    SELECT r.exchange_rate_name, r.processed_at,
           r.total_bid_price / nullif(l.tb_l, 0) - 1 AS change_total_bid_price,
           r.gw / nullif(l.gw_l, 0) - 1 AS change_gap_over_official_wholesale_exchange_rate,
           r.gm / nullif(l.gm_l, 0) - 1 AS change_gap_over_mep_exchange_rate
    FROM r JOIN lagged l
      ON r.exchange_rate_name IS NOT DISTINCT FROM l.exchange_rate_name AND r.processed_at = l.processed_at
)
SELECT exchange_rate_name, processed_at, change_total_bid_price,
       change_gap_over_official_wholesale_exchange_rate, change_gap_over_mep_exchange_rate,
       change_total_bid_price > 0.01 AS is_high_change_total_bid_price,
       change_gap_over_official_wholesale_exchange_rate > 0.015 AS is_high_change_gap_over_official_wholesale_exchange_rate,
       change_gap_over_mep_exchange_rate > 0.03 AS is_high_change_gap_over_mep_exchange_rate
FROM c
