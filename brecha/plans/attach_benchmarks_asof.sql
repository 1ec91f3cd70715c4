-- Benchmarks known at each row's own provider time within its batch.
WITH c AS (
    SELECT processed_at, updated_at, exchange_rate_name, total_bid_price, avg_total_bid_price FROM rate_history
    WHERE updated_at IS NOT NULL
), pick AS (
    SELECT h.exchange_rate_name, h.processed_at, h.updated_at, h.__row,
           arg_max(c.total_bid_price, (c.updated_at, c.total_bid_price))
               FILTER (WHERE c.exchange_rate_name = 'Official Retailer Dollar' AND c.total_bid_price IS NOT NULL)
               AS official_retailer_dollar,
           arg_max(c.total_bid_price, (c.updated_at, c.total_bid_price))
               FILTER (WHERE c.exchange_rate_name = 'Official Wholesale Dollar' AND c.total_bid_price IS NOT NULL)
               AS official_wholesale_dollar,
           arg_max(c.avg_total_bid_price, (c.updated_at, c.avg_total_bid_price))
               FILTER (WHERE starts_with(c.exchange_rate_name, 'MEP') AND c.avg_total_bid_price IS NOT NULL)
               AS avg_mep_dollar
    FROM (SELECT *, row_number() OVER () AS __row FROM rate_history) h
    LEFT JOIN c ON c.processed_at = h.processed_at AND c.updated_at <= h.updated_at
    GROUP BY h.exchange_rate_name, h.processed_at, h.updated_at, h.__row
)
SELECT exchange_rate_name, processed_at, updated_at, official_retailer_dollar, official_wholesale_dollar, avg_mep_dollar
FROM pick
