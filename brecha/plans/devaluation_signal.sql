-- Each rate's daily gap against the official wholesale rate's rise over the next 30 days.
WITH o AS (SELECT fecha, valor FROM {official_indicator_series} WHERE idVariable = 5),
g AS (
    SELECT exchange_rate_name, CAST(processed_at AS DATE) AS day, avg(total_bid_price / nullif(official_wholesale_dollar, 0) - 1) AS gap
    FROM (SELECT DISTINCT * FROM rate_history)
    WHERE source_reference IS DISTINCT FROM 'BCRA' AND total_bid_price <> 0 GROUP BY ALL HAVING gap IS NOT NULL
), r AS (
    SELECT day, (SELECT arg_max(valor, fecha) FROM o WHERE fecha <= day) AS now,
           (SELECT arg_max(valor, fecha) FROM o WHERE fecha <= day + 30) AS later
    FROM (SELECT DISTINCT day FROM g) WHERE day + 30 <= (SELECT max(fecha) FROM o)
), d AS (SELECT exchange_rate_name, gap, later / now - 1 AS rise FROM g JOIN r USING (day) WHERE now <> 0)
SELECT exchange_rate_name, count(*) AS days, avg(gap) AS mean_gap, avg(rise) AS mean_rise,
       CASE WHEN count(*) >= 3 AND min(gap) < max(gap) AND min(rise) < max(rise) THEN corr(gap, rise) END AS correlation
FROM d GROUP BY ALL
