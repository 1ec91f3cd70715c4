-- Each rate's latest tick per 30-minute slot of quote time (UTC); processed_at is the slot end.
WITH t AS (
    SELECT feed, lower(trim(rate_key)) AS rate_key,
           time_bucket(INTERVAL 30 MINUTE, quoted_at) + INTERVAL 30 MINUTE AS processed_at,
           bid, total_bid, ask, total_ask, quoted_at, tick_id
    FROM (SELECT DISTINCT * FROM quote_ticks)
), r AS (
    SELECT *, row_number() OVER (PARTITION BY feed, rate_key, processed_at ORDER BY quoted_at DESC, tick_id DESC) AS rn
    FROM t
)
SELECT feed, rate_key, processed_at, bid, total_bid, ask, total_ask, quoted_at, tick_id FROM r WHERE rn = 1
