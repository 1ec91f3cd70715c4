-- Per rate and UTC day with ticks: scheduled polling slots (16 on weekdays, 14:00-21:30 UTC starts),
-- slots holding a tick within the schedule, slots holding any tick, ticks, and the covered share.
WITH s AS (
    SELECT feed, lower(trim(rate_key)) AS rate_key,
           time_bucket(INTERVAL 30 MINUTE, timezone('UTC', quoted_at)) AS slot_start, count(*) AS ticks
    FROM quote_ticks WHERE quoted_at IS NOT NULL
    GROUP BY ALL
), d AS (
    SELECT *, CAST(slot_start AS DATE) AS day, isodow(slot_start) BETWEEN 1 AND 5 AS weekday,
           hour(slot_start) * 60 + minute(slot_start) BETWEEN 840 AND 1290 AS in_hours
    FROM s
), g AS (
    SELECT feed, rate_key, day,
           CAST(max(CASE WHEN weekday THEN 16 ELSE 0 END) AS INTEGER) AS scheduled_slots,
           CAST(count(*) FILTER (WHERE weekday AND in_hours) AS INTEGER) AS covered_slots,
           CAST(count(*) AS INTEGER) AS active_slots,
           CAST(sum(ticks) AS BIGINT) AS ticks
    FROM d GROUP BY feed, rate_key, day
)
SELECT *, CASE WHEN scheduled_slots > 0 THEN covered_slots / scheduled_slots END AS coverage FROM g
