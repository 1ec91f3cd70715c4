-- Maximal runs of consecutive batches with an arbitrage opportunity.
WITH b AS (
    SELECT processed_at,
           max(CASE WHEN source_reference = 'Criptoya - Cripto' AND exchange_rate_name IN ('Zorzal', 'Carpincho',
               'Hornero', 'Yaguarete', 'Tero', 'Nandu', 'Coati', 'Pampa Coin', 'Vizcacha', 'Tucan Cash',
               'Quirquincho') THEN total_bid_price END)
           / nullif(min(CASE WHEN source_reference = 'Criptoya - Cripto' AND exchange_rate_name IN ('Zorzal',
               'Carpincho', 'Hornero', 'Yaguarete', 'Tero', 'Nandu', 'Coati', 'Pampa Coin', 'Vizcacha',
               'Tucan Cash', 'Quirquincho') THEN total_ask_price END), 0) - 1 AS ratio
    FROM rate_history WHERE source_reference IS DISTINCT FROM 'BCRA'
    GROUP BY processed_at
), f AS (
    SELECT processed_at, ratio, coalesce(ratio > 0.01, false) AS flag,
           row_number() OVER (ORDER BY processed_at)
           - row_number() OVER (PARTITION BY coalesce(ratio > 0.01, false) ORDER BY processed_at) AS grp
    FROM b
)
SELECT min(processed_at) AS start_at, max(processed_at) AS end_at, count(*) AS batches, max(ratio) AS peak_ratio
FROM f WHERE flag GROUP BY grp
