-- Per batch seen in any landed table: valid quote counts per source and whether all five landed.
WITH o AS (SELECT processed_at, CAST(el ->> 'idVariable' AS BIGINT) AS idVariable, CAST(el ->> 'cdSerie' AS BIGINT) AS cdSerie,
           el ->> 'descripcion' AS descripcion, el ->> 'fecha' AS fecha, CAST(el ->> 'valor' AS DOUBLE) AS valor
    FROM (SELECT processed_at, unnest(CAST(json_extract(payload, '$.results') AS JSON[])) AS el
          FROM (SELECT DISTINCT processed_at, payload FROM official_payloads)
          WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.results') = 'ARRAY')), t AS (SELECT processed_at, key AS index,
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
b AS (SELECT DISTINCT processed_at, ticker, bar_ts, adj_close FROM price_bars),
k AS (SELECT processed_at, 'official' AS k FROM o WHERE idVariable IN (4, 5)
      UNION ALL SELECT processed_at, 'other' FROM t
      UNION ALL SELECT processed_at, 'mep' FROM m
      UNION ALL SELECT processed_at, 'crypto' FROM c
      UNION ALL SELECT processed_at, 'bar' FROM b
      UNION ALL SELECT processed_at, NULL FROM official_payloads
      UNION ALL SELECT processed_at, NULL FROM dollar_payloads
      UNION ALL SELECT processed_at, NULL FROM crypto_payloads),
g AS (SELECT processed_at,
             count(*) FILTER (WHERE k = 'official') AS official_rows, count(*) FILTER (WHERE k = 'other') AS other_rows,
             count(*) FILTER (WHERE k = 'mep') AS mep_rows, count(*) FILTER (WHERE k = 'crypto') AS crypto_rows,
             count(*) FILTER (WHERE k = 'bar') AS bar_rows
      FROM k GROUP BY processed_at)
SELECT *, official_rows > 0 AND other_rows > 0 AND mep_rows > 0 AND crypto_rows > 0 AND bar_rows > 0 AS complete FROM g
