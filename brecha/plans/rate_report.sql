-- Newest batch's headline rates ranked by rounded bid, with percent change since the previous observation.
WITH r AS (
    SELECT exchange_rate_name, source_reference, processed_at, total_bid_price
    FROM rate_history WHERE source_reference IS DISTINCT FROM 'BCRA'
), obs AS (
    SELECT exchange_rate_name, processed_at, max(total_bid_price) AS tb FROM r GROUP BY ALL
), lagged AS (
    SELECT exchange_rate_name, processed_at,
           lag(tb) OVER (PARTITION BY exchange_rate_name ORDER BY processed_at) AS tb_l
    FROM obs
), newest AS (
    SELECT r.*, r.total_bid_price / nullif(l.tb_l, 0) - 1 AS change_total_bid_price
    FROM r JOIN lagged l USING (exchange_rate_name, processed_at)
    WHERE r.processed_at = (SELECT max(processed_at) FROM rate_history)
      AND coalesce(r.exchange_rate_name NOT IN ('Tourist Dollar', 'Saving Dollar'), true)
      AND (r.exchange_rate_name IN ('Zorzal', 'Carpincho', 'Hornero', 'Yaguarete', 'Tero', 'Nandu', 'Coati',
                                    'Pampa Coin', 'Vizcacha', 'Tucan Cash', 'Quirquincho')
           OR r.source_reference <> 'Criptoya - Cripto'
           OR r.exchange_rate_name = 'Zorzal P2P')
), shaped AS (
    SELECT exchange_rate_name,
           round_even(total_bid_price * 100, 0) / 100 AS bid_price,
           round_even(change_total_bid_price * 100 * 100, 0) / 100 AS change_pct
    FROM newest
)
SELECT exchange_rate_name, bid_price, change_pct,
       CAST(row_number() OVER (ORDER BY bid_price DESC NULLS LAST, exchange_rate_name) AS INTEGER) AS position
FROM shaped
