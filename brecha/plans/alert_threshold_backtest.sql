-- Messages of each alert kind under scaled thresholds, from the quotes themselves.
WITH h AS (
    SELECT *, total_bid_price / nullif(official_wholesale_dollar, 0) - 1 AS gw, total_bid_price / nullif(avg_mep_dollar, 0) - 1 AS gm
    FROM rate_history WHERE source_reference IS DISTINCT FROM 'BCRA'
), reported AS (
    SELECT * FROM h WHERE coalesce(exchange_rate_name NOT IN ('Tourist Dollar', 'Saving Dollar'), true)
), obs AS (
    SELECT exchange_rate_name, processed_at, max(total_bid_price) AS tb FROM h GROUP BY ALL
), lagged AS (
    SELECT exchange_rate_name, processed_at, lag(tb) OVER (PARTITION BY exchange_rate_name ORDER BY processed_at) AS before FROM obs
), v AS (
    SELECT 'official_gap' AS kind, 0.45::DOUBLE AS base, processed_at, gw AS value FROM reported
    UNION ALL SELECT 'mep_gap', 0.03::DOUBLE, processed_at, gm FROM reported
    UNION ALL SELECT 'arbitrage', 0.01::DOUBLE, processed_at, arbitrage_ratio FROM {cross_exchange_arbitrage}
    UNION ALL SELECT 'price_rise', 0.01::DOUBLE, r.processed_at, r.total_bid_price / nullif(l.before, 0) - 1
    FROM reported r JOIN lagged l ON r.processed_at = l.processed_at AND r.exchange_rate_name IS NOT DISTINCT FROM l.exchange_rate_name
), k AS (
    SELECT * FROM (VALUES ('official_gap', 0.45::DOUBLE), ('mep_gap', 0.03::DOUBLE), ('arbitrage', 0.01::DOUBLE), ('price_rise', 0.01::DOUBLE)) t(kind, base),
                  (VALUES (0.5::DOUBLE), (0.75::DOUBLE), (1::DOUBLE), (1.25::DOUBLE), (1.5::DOUBLE), (2::DOUBLE)) f(factor)
)
SELECT k.kind, k.factor, k.base * k.factor AS threshold, count(v.value) AS messages, count(DISTINCT v.processed_at) AS batches
FROM k LEFT JOIN v ON v.kind = k.kind AND v.value > k.base * k.factor GROUP BY ALL
