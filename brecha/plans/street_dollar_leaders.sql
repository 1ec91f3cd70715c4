-- Correlation of each rate's hourly moves with the street dollar's, up to six hours later or earlier.
WITH p AS (
    SELECT feed, lower(trim(rate_key)) AS rate_key, epoch_us(quoted_at) // 3600000000 AS hour,
           arg_max(total_bid, (quoted_at, tick_id)) AS price
    FROM quote_ticks WHERE total_bid > 0 GROUP BY ALL
), m AS (
    SELECT a.feed, a.rate_key, a.hour, a.price / b.price - 1 AS move
    FROM p a JOIN p b ON a.feed = b.feed AND a.rate_key = b.rate_key AND b.hour = a.hour - 1
), s AS (SELECT hour, move AS led FROM m WHERE feed = 'dollar' AND rate_key = 'blue')
SELECT feed, rate_key, CAST(lead AS INTEGER) AS lead_hours, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND min(move) < max(move) AND min(led) < max(led) THEN corr(move, led) END AS correlation
FROM m JOIN range(-6, 7) r(lead) ON true JOIN s ON s.hour = m.hour + lead
WHERE NOT (feed = 'dollar' AND rate_key = 'blue') GROUP BY ALL
