-- Per crypto venue and month: the month's crypto batches, those quoting the venue, and those
-- missing it, zero-filling it (a total of 0) or quoting it more than 30 minutes old, with shares.
-- A venue has a row for every month with crypto batches from its first on.
WITH c AS (
    SELECT * FROM rate_history WHERE source_reference = 'Criptoya - Cripto' AND processed_at IS NOT NULL
), vb AS (
    SELECT exchange_rate_name, processed_at,
           bool_or(total_bid_price = 0 OR total_ask_price = 0) AS zero,
           bool_or(updated_at < processed_at - INTERVAL 30 MINUTE) AS stale
    FROM c GROUP BY exchange_rate_name, processed_at
), vm AS (
    SELECT exchange_rate_name, CAST(date_trunc('month', processed_at) AS DATE) AS month,
           count(*) AS quoted_batches, count(*) FILTER (WHERE zero) AS zero_filled_batches,
           count(*) FILTER (WHERE stale) AS stale_batches
    FROM vb GROUP BY 1, 2
), mb AS (
    SELECT CAST(date_trunc('month', processed_at) AS DATE) AS month, count(DISTINCT processed_at) AS month_batches
    FROM c GROUP BY 1
), venues AS (
    SELECT exchange_rate_name, min(month) AS first_month FROM vm GROUP BY 1
), filled AS (
    SELECT v.exchange_rate_name, mb.month, month_batches, coalesce(quoted_batches, 0) AS quoted_batches,
           coalesce(zero_filled_batches, 0) AS zero_filled_batches, coalesce(stale_batches, 0) AS stale_batches
    FROM venues v JOIN mb ON mb.month >= v.first_month
    LEFT JOIN vm ON vm.month = mb.month AND vm.exchange_rate_name IS NOT DISTINCT FROM v.exchange_rate_name
)
SELECT exchange_rate_name, month, month_batches, quoted_batches, month_batches - quoted_batches AS missing_batches,
       zero_filled_batches, stale_batches,
       (month_batches - quoted_batches) / month_batches AS missing_share,
       zero_filled_batches / month_batches AS zero_filled_share,
       stale_batches / month_batches AS stale_share
FROM filled
