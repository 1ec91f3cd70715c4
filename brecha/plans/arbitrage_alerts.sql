-- At most one arbitrage alert per batch, ratio in percent rounded as the exact double.
WITH b AS (
    SELECT processed_at,
           max(CASE WHEN source_reference = 'Criptoya - Cripto' AND exchange_rate_name IN (
               'Zorzal', 'Carpincho', 'Hornero', 'Yaguarete', 'Tero', 'Nandu', 'Coati', 'Pampa Coin',
               'Vizcacha', 'Tucan Cash', 'Quirquincho') THEN total_bid_price END)
           / nullif(min(CASE WHEN source_reference = 'Criptoya - Cripto' AND exchange_rate_name IN (
               'Zorzal', 'Carpincho', 'Hornero', 'Yaguarete', 'Tero', 'Nandu', 'Coati', 'Pampa Coin',
               'Vizcacha', 'Tucan Cash', 'Quirquincho') THEN total_ask_price END), 0) - 1 AS arbitrage_ratio
    FROM rate_history WHERE source_reference IS DISTINCT FROM 'BCRA'
    GROUP BY processed_at
), c AS (
    SELECT h.processed_at, h.exchange_rate_name, h.total_bid_price, b.arbitrage_ratio,
           row_number() OVER (PARTITION BY h.processed_at
                              ORDER BY h.total_bid_price DESC, h.exchange_rate_name) AS rn
    FROM rate_history h JOIN b USING (processed_at)
    WHERE h.source_reference = 'Criptoya - Cripto'
      AND h.exchange_rate_name IN ('Zorzal', 'Carpincho', 'Hornero', 'Yaguarete', 'Tero', 'Nandu', 'Coati',
                                   'Pampa Coin', 'Vizcacha', 'Tucan Cash', 'Quirquincho')
      AND b.arbitrage_ratio > 0.01
)
SELECT processed_at, exchange_rate_name, CAST(printf('%.2f', arbitrage_ratio * 100) AS DOUBLE) AS ratio_pct FROM c WHERE rn = 1
