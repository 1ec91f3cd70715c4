-- Per batch and source: mean bid and ask over non-zero prices against the stored mean.
WITH d AS (SELECT DISTINCT * FROM rate_history),
a AS (
    SELECT processed_at, source_reference,
           avg(CASE WHEN total_bid_price > 0 THEN total_bid_price END) AS mean_total_bid,
           avg(CASE WHEN total_ask_price > 0 THEN total_ask_price END) AS mean_total_ask,
           max(avg_total_bid_price) AS stored_avg_bid
    FROM d GROUP BY processed_at, source_reference
)
SELECT *, coalesce(abs(stored_avg_bid - mean_total_bid) > 1e-6 * abs(mean_total_bid), false) AS mismatch FROM a
