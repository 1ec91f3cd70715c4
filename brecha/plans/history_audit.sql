-- Per batch and source, how the stored history differs from one rebuilt from the landed data.
WITH s AS (
    SELECT processed_at, source_reference, exchange_rate_name, max(total_bid_price) AS bid, max(total_ask_price) AS ask, true AS held
    FROM rate_history GROUP BY ALL
), r AS (
    SELECT processed_at, source_reference, exchange_rate_name, max(coalesce(total_bid_price, 0)) AS bid,
           max(coalesce(total_ask_price, 0)) AS ask, true AS held
    FROM {union_quotes} WHERE processed_at <= (SELECT max(processed_at) FROM rate_history) GROUP BY ALL
), b AS (
    SELECT coalesce(s.processed_at, r.processed_at) AS processed_at, coalesce(s.source_reference, r.source_reference) AS source_reference,
           s.held AS s_held, r.held AS r_held, abs(s.bid - r.bid) > 0.005 OR abs(s.ask - r.ask) > 0.005 AS changed
    FROM s FULL JOIN r ON s.processed_at = r.processed_at AND s.source_reference = r.source_reference
                      AND coalesce(s.exchange_rate_name, chr(1)) = coalesce(r.exchange_rate_name, chr(1))
)
SELECT processed_at, source_reference, count(s_held) AS stored_rates, count(r_held) AS rebuilt_rates,
       count(*) FILTER (s_held IS NULL) AS missing_rates, count(*) FILTER (r_held IS NULL) AS extra_rates,
       count(*) FILTER (s_held AND r_held AND changed) AS changed_rates
FROM b GROUP BY ALL
