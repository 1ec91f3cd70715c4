-- Null counts of the history's not-null columns, with pass / error status.
WITH c AS (
    SELECT count(*) FILTER (WHERE exchange_rate_token IS NULL) AS exchange_rate_token,
           count(*) FILTER (WHERE exchange_rate_name IS NULL) AS exchange_rate_name,
           count(*) FILTER (WHERE indicator_description IS NULL) AS indicator_description,
           count(*) FILTER (WHERE source_reference IS NULL) AS source_reference,
           count(*) FILTER (WHERE official_retailer_dollar IS NULL) AS official_retailer_dollar,
           count(*) FILTER (WHERE official_wholesale_dollar IS NULL) AS official_wholesale_dollar,
           count(*) FILTER (WHERE avg_mep_dollar IS NULL) AS avg_mep_dollar,
           count(*) FILTER (WHERE updated_at IS NULL) AS updated_at,
           count(*) FILTER (WHERE processed_at IS NULL) AS processed_at
    FROM rate_history
), u AS (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE failures)
SELECT column_name, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status
FROM u
