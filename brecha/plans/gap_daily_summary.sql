-- Per rate and local day: observations and wholesale / MEP gap statistics over distinct rows.
WITH d AS (SELECT DISTINCT * FROM rate_history WHERE source_reference IS DISTINCT FROM 'BCRA'),
g AS (
    SELECT exchange_rate_name, CAST(processed_at AS DATE) AS day,
           total_bid_price / nullif(official_wholesale_dollar, 0) - 1 AS gw,
           total_bid_price / nullif(avg_mep_dollar, 0) - 1 AS gm
    FROM d
)
SELECT exchange_rate_name, day, count(*) AS observations, avg(gw) AS avg_wholesale_gap,
       min(gw) AS min_wholesale_gap, max(gw) AS max_wholesale_gap, avg(gm) AS avg_mep_gap
FROM g GROUP BY exchange_rate_name, day
