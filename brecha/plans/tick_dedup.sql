-- One row per delivery id; redeliveries are identical rows.
SELECT DISTINCT ON (tick_id) tick_id, feed, rate_key, bid, total_bid, ask, total_ask, quoted_at, received_at
FROM quote_ticks
