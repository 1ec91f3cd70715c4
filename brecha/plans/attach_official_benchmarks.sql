-- Each batch's latest retail and wholesale official rate on every row of the batch.
WITH b AS (
    SELECT processed_at,
           arg_max(total_bid_price, (coalesce(updated_at, TIMESTAMP '0001-01-01'), total_bid_price))
               FILTER (WHERE exchange_rate_name = 'Official Retailer Dollar' AND total_bid_price IS NOT NULL)
               AS official_retailer_dollar,
           arg_max(total_bid_price, (coalesce(updated_at, TIMESTAMP '0001-01-01'), total_bid_price))
               FILTER (WHERE exchange_rate_name = 'Official Wholesale Dollar' AND total_bid_price IS NOT NULL)
               AS official_wholesale_dollar
    FROM rate_history GROUP BY processed_at
)
SELECT h.exchange_rate_name, h.processed_at, h.updated_at, b.official_retailer_dollar, b.official_wholesale_dollar
FROM rate_history h JOIN b USING (processed_at)
