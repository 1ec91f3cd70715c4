-- One raw row per venue key of each distinct valid crypto body (every value an object).
WITH l AS (SELECT DISTINCT processed_at, payload FROM crypto_payloads),
v AS (SELECT * FROM l WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
e AS (SELECT processed_at, payload, j.key, j.value FROM v, json_each(v.payload) AS j),
ok AS (SELECT processed_at, payload FROM e GROUP BY processed_at, payload HAVING bool_and(json_type(value) = 'OBJECT'))
SELECT e.processed_at, e.key AS index,
       CAST(e.value ->> 'bid' AS DOUBLE) AS bid, CAST(e.value ->> 'totalBid' AS DOUBLE) AS totalBid,
       CAST(e.value ->> 'ask' AS DOUBLE) AS ask, CAST(e.value ->> 'totalAsk' AS DOUBLE) AS totalAsk,
       CAST(e.value ->> 'time' AS DOUBLE) AS time
FROM e JOIN ok USING (processed_at, payload)
