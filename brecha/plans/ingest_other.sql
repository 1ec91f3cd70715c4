-- One raw row per saving, tourist and parallel dollar key present in each distinct valid dollar body.
WITH l AS (SELECT DISTINCT processed_at, payload FROM dollar_payloads),
v AS (SELECT * FROM l WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
k AS (SELECT processed_at, payload, unnest(['ahorro', 'tarjeta', 'blue']) AS key FROM v)
SELECT processed_at, key AS index,
       CAST(json_extract(payload, '$.' || key) ->> 'price' AS DOUBLE) AS price,
       CAST(json_extract(payload, '$.' || key) ->> 'bid' AS DOUBLE) AS bid,
       CAST(json_extract(payload, '$.' || key) ->> 'ask' AS DOUBLE) AS ask,
       CAST(json_extract(payload, '$.' || key) ->> 'timestamp' AS DOUBLE) AS timestamp
FROM k WHERE json_type(payload, '$.' || key) = 'OBJECT'
