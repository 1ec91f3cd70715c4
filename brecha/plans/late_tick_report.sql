-- Per feed and UTC day of quote time: ticks, late ticks (over 5 minutes) and the greatest delay.
WITH t AS (
    SELECT tick_id, arg_min(feed, received_at) AS feed, arg_min(quoted_at, received_at) AS quoted_at,
           min(received_at) AS received_at
    FROM quote_ticks GROUP BY tick_id
), d AS (SELECT feed, CAST(timezone('UTC', quoted_at) AS DATE) AS day,
                epoch_us(received_at) - epoch_us(quoted_at) AS delay_us FROM t)
SELECT feed, day, count(*) AS ticks, count(*) FILTER (WHERE delay_us > 300000000) AS late_ticks,
       CAST(floor(max(delay_us) / 1e6) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY feed, day
