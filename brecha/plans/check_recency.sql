-- Per batch: whether the newest crypto quote is over 30 minutes old, or the newest official rate over a day.
WITH g AS (
    SELECT processed_at, source_reference, max(updated_at) AS newest_updated_at
    FROM rate_history WHERE source_reference IN ('Criptoya - Cripto', 'BCRA')
    GROUP BY processed_at, source_reference
), s AS (
    SELECT *, coalesce(newest_updated_at < processed_at - CASE WHEN source_reference = 'BCRA'
                       THEN INTERVAL 1 DAY ELSE INTERVAL 30 MINUTE END, true) AS stale
    FROM g
)
SELECT processed_at, source_reference, newest_updated_at, stale, CASE WHEN stale THEN 'warn' ELSE 'pass' END AS status
FROM s
