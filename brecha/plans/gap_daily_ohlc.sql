-- First, last, highest and lowest wholesale gap per rate and local day, missing prices left out.
WITH g AS (
    SELECT exchange_rate_name, processed_at, total_bid_price / nullif(official_wholesale_dollar, 0) - 1 AS gap
    FROM rate_history WHERE source_reference IS DISTINCT FROM 'BCRA' AND total_bid_price <> 0
), b AS (
    SELECT exchange_rate_name, processed_at, max(gap) AS gap, min(gap) AS least FROM g WHERE gap IS NOT NULL GROUP BY ALL
)
SELECT exchange_rate_name, CAST(processed_at AS DATE) AS day, arg_min(gap, processed_at) AS open_gap,
       arg_max(gap, processed_at) AS close_gap, max(gap) AS high_gap, min(least) AS low_gap
FROM b GROUP BY ALL
