-- All four alert kinds of every batch, in the order official gap, MEP gap, arbitrage, price rise.
WITH h AS (
    SELECT *, total_bid_price / nullif(official_wholesale_dollar, 0) - 1 AS gw,
              total_bid_price / nullif(avg_mep_dollar, 0) - 1 AS gm
    FROM rate_history WHERE source_reference IS DISTINCT FROM 'BCRA'
), reported AS (
    SELECT * FROM h WHERE coalesce(exchange_rate_name NOT IN ('Tourist Dollar', 'Saving Dollar'), true)
), b AS (
    SELECT processed_at,
           max(CASE WHEN source_reference = 'Criptoya - Cripto' AND exchange_rate_name IN ('Zorzal', 'Carpincho',
               'Hornero', 'Yaguarete', 'Tero', 'Nandu', 'Coati', 'Pampa Coin', 'Vizcacha', 'Tucan Cash',
               'Quirquincho') THEN total_bid_price END)
           / nullif(min(CASE WHEN source_reference = 'Criptoya - Cripto' AND exchange_rate_name IN ('Zorzal',
               'Carpincho', 'Hornero', 'Yaguarete', 'Tero', 'Nandu', 'Coati', 'Pampa Coin', 'Vizcacha',
               'Tucan Cash', 'Quirquincho') THEN total_ask_price END), 0) - 1 AS ratio
    FROM h GROUP BY processed_at
), arb AS (
    SELECT h.processed_at, h.exchange_rate_name, b.ratio,
           row_number() OVER (PARTITION BY h.processed_at ORDER BY h.total_bid_price DESC, h.exchange_rate_name) AS rn
    FROM h JOIN b USING (processed_at)
    WHERE h.source_reference = 'Criptoya - Cripto'
      AND h.exchange_rate_name IN ('Zorzal', 'Carpincho', 'Hornero', 'Yaguarete', 'Tero', 'Nandu', 'Coati',
                                   'Pampa Coin', 'Vizcacha', 'Tucan Cash', 'Quirquincho')
      AND b.ratio > 0.01
), obs AS (
    SELECT exchange_rate_name, processed_at, max(total_bid_price) AS tb FROM h GROUP BY ALL
), lagged AS (
    SELECT exchange_rate_name, processed_at,
           lag(tb) OVER (PARTITION BY exchange_rate_name ORDER BY processed_at) AS tb_l
    FROM obs
), rise AS (
    SELECT r.processed_at, r.exchange_rate_name, r.total_bid_price, l.tb_l,
           r.total_bid_price / nullif(l.tb_l, 0) - 1 AS ch
    FROM reported r JOIN lagged l USING (exchange_rate_name, processed_at)
), alerts AS (
    SELECT processed_at, 'official_gap' AS kind, 1 AS seq, exchange_rate_name, printf('%.2f', gw * 100) AS pct,
           exchange_rate_name || ' trades ' || printf('%.2f', gw * 100) || '% above the official wholesale dollar' AS body
    FROM reported WHERE gw > 0.45
    UNION ALL
    SELECT processed_at, 'mep_gap', 2, exchange_rate_name, printf('%.2f', gm * 100),
           exchange_rate_name || ' trades ' || printf('%.2f', gm * 100) || '% above the average MEP dollar'
    FROM reported WHERE gm > 0.03
    UNION ALL
    SELECT processed_at, 'arbitrage', 3, exchange_rate_name, printf('%.2f', ratio * 100),
           'Arbitrage opportunity of ' || printf('%.2f', ratio * 100) || '% across top exchanges, selling at '
           || exchange_rate_name
    FROM arb WHERE rn = 1
    UNION ALL
    SELECT processed_at, 'price_rise', 4, exchange_rate_name, printf('%.2f', ch * 100),
           exchange_rate_name || ' bid rose ' || printf('%.2f', ch * 100) || '% since its previous observation, from '
           || printf('%.2f', tb_l) || ' to ' || printf('%.2f', total_bid_price)
    FROM rise WHERE ch > 0.01
)
SELECT processed_at, kind, CAST(seq AS INTEGER) AS seq, exchange_rate_name, CAST(pct AS DOUBLE) AS value_pct,
       body, CAST(json_object('body', body) AS VARCHAR) AS payload
FROM alerts
