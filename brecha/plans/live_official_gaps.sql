-- Each sampled slot's gap over the wholesale rate of the latest batch at or before the slot's end.
WITH k AS (
    SELECT processed_at + INTERVAL 3 HOUR AS at, arg_max(valor, (fecha, valor)) AS rate
    FROM {ingest_official} WHERE idVariable = 5 AND valor IS NOT NULL GROUP BY ALL
), s AS (SELECT *, timezone('UTC', processed_at) AS slot_end FROM {snapshot_quotes})
SELECT feed, rate_key, processed_at, total_bid, rate AS official_wholesale_dollar, total_bid / nullif(rate, 0) - 1 AS gap,
       total_bid / nullif(rate, 0) - 1 > 0.45 AS is_high_official_gap
FROM s ASOF LEFT JOIN k ON s.slot_end >= k.at
