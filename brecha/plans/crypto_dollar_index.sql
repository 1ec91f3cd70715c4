-- Hourly median over crypto venues of their time-weighted mid price.
WITH t AS (
    SELECT lower(trim(rate_key)) AS venue, epoch_us(quoted_at) AS start, arg_max(coalesce(total_ask, 0), tick_id) AS ask,
           arg_max(coalesce(total_bid, 0), tick_id) AS bid
    FROM quote_ticks WHERE feed = 'crypto' GROUP BY ALL
), q AS (
    SELECT *, least(lead(start) OVER (PARTITION BY venue ORDER BY start), start + 1800000000) AS stop FROM t
), h AS (SELECT DISTINCT unnest([start // 3600000000, start // 3600000000 + 1]) * 3600000000 AS hour FROM q),
p AS (
    SELECT hour, venue, (bid + ask) / 2 AS mid, least(stop, hour + 3600000000) - greatest(start, hour) AS span
    FROM h JOIN q ON start < hour + 3600000000 AND stop > hour WHERE bid > 0 AND ask > 0
), v AS (SELECT hour, venue, sum(mid * span) / sum(span) AS price FROM p GROUP BY ALL)
SELECT to_timestamp(hour // 1000000) AS hour, count(*) AS venues, median(price) AS index_price FROM v GROUP BY ALL
