-- History rows whose provider time lags their batch by more than the source's freshness limit.
SELECT exchange_rate_name, source_reference, processed_at, updated_at,
       CAST(floor(epoch_us(processed_at - updated_at) / 1e6) AS BIGINT) AS lag_seconds
FROM rate_history
WHERE (source_reference = 'Criptoya - Cripto' AND updated_at < processed_at - INTERVAL 30 MINUTE)
   OR (source_reference = 'BCRA' AND updated_at < processed_at - INTERVAL 1 DAY)
