-- Per batch: best top-exchange bid and ask, arbitrage ratio and flag.
WITH b AS (
    SELECT processed_at,
           max(CASE WHEN source_reference = 'Criptoya - Cripto' AND exchange_rate_name IN ('Zorzal', 'Carpincho',
                    'Hornero', 'Yaguarete', 'Tero', 'Nandu', 'Coati', 'Pampa Coin', 'Vizcacha', 'Tucan Cash',
                    'Quirquincho') THEN total_bid_price END) AS max_total_bid_price,
           min(CASE WHEN source_reference = 'Criptoya - Cripto' AND exchange_rate_name IN ('Zorzal', 'Carpincho',
                    'Hornero', 'Yaguarete', 'Tero', 'Nandu', 'Coati', 'Pampa Coin', 'Vizcacha', 'Tucan Cash',
                    'Quirquincho') THEN total_ask_price END) AS min_total_ask_price
    FROM rate_history
    WHERE source_reference IS DISTINCT FROM 'BCRA'
    GROUP BY processed_at
)
SELECT processed_at, max_total_bid_price, min_total_ask_price,
       max_total_bid_price / nullif(min_total_ask_price, 0) - 1 AS arbitrage_ratio,
       max_total_bid_price / nullif(min_total_ask_price, 0) - 1 > 0.01 AS is_arbitrage_opportunity
FROM b
