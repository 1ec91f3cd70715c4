-- Every raw quote time (other, MEP, crypto) as Buenos Aires wall time (UTC-3), rounded to the second.
WITH o AS (SELECT processed_at, key AS index,
           CAST(json_extract(payload, '$.' || key) ->> 'price' AS DOUBLE) AS price,
           CAST(json_extract(payload, '$.' || key) ->> 'bid' AS DOUBLE) AS bid,
           CAST(json_extract(payload, '$.' || key) ->> 'ask' AS DOUBLE) AS ask,
           CAST(json_extract(payload, '$.' || key) ->> 'timestamp' AS DOUBLE) AS timestamp
    FROM (SELECT processed_at, payload, unnest(['ahorro', 'tarjeta', 'blue']) AS key
          FROM (SELECT DISTINCT processed_at, payload FROM dollar_payloads)
          WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')
    WHERE json_type(payload, '$.' || key) = 'OBJECT'), m AS (SELECT processed_at, 'MEP ' || bond || ' ' || label AS index,
           CAST(e ->> 'price' AS DOUBLE) AS price, CAST(e ->> 'variation' AS DOUBLE) AS variation,
           CAST(e ->> 'timestamp' AS DOUBLE) AS timestamp
    FROM (SELECT processed_at, bond, label, json_extract(payload, '$.mep.' || bond || '.' || term) AS e
          FROM (SELECT DISTINCT processed_at, payload FROM dollar_payloads
                WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
               (SELECT unnest(['ax29', 'gz31', 'letq']) AS bond),
               (SELECT * FROM (VALUES ('ci', 'CI'), ('24hs', '24 hs')) AS x(term, label)))
    WHERE json_type(e) = 'OBJECT'), c AS (SELECT e.processed_at, e.key AS index,
           CAST(e.value ->> 'bid' AS DOUBLE) AS bid, CAST(e.value ->> 'totalBid' AS DOUBLE) AS totalBid,
           CAST(e.value ->> 'ask' AS DOUBLE) AS ask, CAST(e.value ->> 'totalAsk' AS DOUBLE) AS totalAsk,
           CAST(e.value ->> 'time' AS DOUBLE) AS time
    FROM (SELECT __id, processed_at, j.key, j.value
          FROM (SELECT row_number() OVER () AS __id, * FROM (SELECT DISTINCT processed_at, payload FROM crypto_payloads) WHERE json_valid(payload) AND json_type(payload) = 'OBJECT') v,
               json_each(v.payload) AS j) e
    WHERE e.__id IN (SELECT __id FROM (SELECT row_number() OVER () AS __id, * FROM (SELECT DISTINCT processed_at, payload FROM crypto_payloads)
                                       WHERE json_valid(payload) AND json_type(payload) = 'OBJECT') v2
                     WHERE coalesce((SELECT bool_and(json_type(j2.value) = 'OBJECT') FROM json_each(v2.payload) AS j2), true))),
u AS (SELECT 'other' AS source, processed_at, index, timestamp AS epoch FROM o
      UNION ALL SELECT 'mep', processed_at, index, timestamp FROM m
      UNION ALL SELECT 'crypto', processed_at, index, time FROM c)
SELECT source, processed_at, index, epoch,
       make_timestamp(CAST(round(epoch) AS BIGINT) * 1000000) - INTERVAL 3 HOUR AS updated_at FROM u
