-- Rate-and-batch pairs stored more than once.
SELECT exchange_rate_name, processed_at, count(*) AS copies
FROM rate_history GROUP BY exchange_rate_name, processed_at HAVING count(*) > 1
