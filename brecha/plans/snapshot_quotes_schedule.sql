-- As the 30-minute sampling, keeping slots that start Monday to Friday, 14:00 to 21:30 UTC.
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
  AND isodow(timezone('UTC', processed_at - INTERVAL 30 MINUTE)) BETWEEN 1 AND 5
  AND hour(timezone('UTC', processed_at - INTERVAL 30 MINUTE)) * 60 + minute(timezone('UTC', processed_at - INTERVAL 30 MINUTE)) BETWEEN 840 AND 1290
