-- Each polled crypto quote of the history beside the tick-sampled quote (latest tick, ties by
-- greatest tick id) of the 30-minute UTC slot holding its batch time (local time, UTC-3).
WITH t AS (
    SELECT feed, lower(trim(rate_key)) AS rate_key,
           timezone('UTC', time_bucket(INTERVAL 30 MINUTE, quoted_at) + INTERVAL 30 MINUTE) AS slot_end,
           total_bid, total_ask, quoted_at, tick_id
    FROM (SELECT DISTINCT * FROM quote_ticks)
), r AS (
    SELECT *, row_number() OVER (PARTITION BY feed, rate_key, slot_end ORDER BY quoted_at DESC, tick_id DESC) AS rn
    FROM t
), s AS (
    SELECT CASE WHEN n.exchange_name_original IS NULL THEN r.rate_key
                WHEN n.exchange_name_new IN ('null', 'none') THEN NULL ELSE n.exchange_name_new END AS exchange_rate_name,
           slot_end, total_bid, total_ask, quoted_at
    FROM r LEFT JOIN exchange_names n ON lower(r.rate_key) = n.exchange_name_original
    WHERE rn = 1 AND feed = 'crypto'
), p AS (
    SELECT exchange_rate_name, processed_at,
           time_bucket(INTERVAL 30 MINUTE, processed_at + INTERVAL 3 HOUR) + INTERVAL 30 MINUTE AS slot_end,
           total_bid_price, total_ask_price
    FROM rate_history WHERE source_reference = 'Criptoya - Cripto' AND processed_at IS NOT NULL
)
SELECT p.exchange_rate_name, p.processed_at, p.slot_end, p.total_bid_price AS polled_total_bid,
       p.total_ask_price AS polled_total_ask, s.total_bid AS sampled_total_bid, s.total_ask AS sampled_total_ask,
       s.quoted_at AS sampled_quoted_at, p.total_bid_price / nullif(s.total_bid, 0) - 1 AS bid_gap
FROM p LEFT JOIN s ON p.exchange_rate_name = s.exchange_rate_name AND p.slot_end = s.slot_end
