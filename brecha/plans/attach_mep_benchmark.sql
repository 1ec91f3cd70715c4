-- Each batch's latest average MEP dollar on every row of the batch.
WITH b AS (
    SELECT processed_at,
           arg_max(avg_total_bid_price, (coalesce(updated_at, TIMESTAMP '0001-01-01'), avg_total_bid_price))
               FILTER (WHERE starts_with(exchange_rate_name, 'MEP') AND avg_total_bid_price IS NOT NULL)
               AS avg_mep_dollar
    FROM rate_history GROUP BY processed_at
)
SELECT h.exchange_rate_name, h.processed_at, b.avg_mep_dollar
FROM rate_history h JOIN b USING (processed_at)
