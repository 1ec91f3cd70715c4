-- Batch times the landed data would add to the stored history: those newer than its latest batch.
-- A NaN close is recognised by its text form, which also catches NaN bit patterns isnan() misses.
WITH q AS (
WITH so AS (WITH r AS (SELECT processed_at, CAST(el ->> 'idVariable' AS BIGINT) AS idVariable, CAST(el ->> 'cdSerie' AS BIGINT) AS cdSerie,
           el ->> 'descripcion' AS descripcion, el ->> 'fecha' AS fecha, CAST(el ->> 'valor' AS DOUBLE) AS valor
    FROM (SELECT processed_at, unnest(CAST(json_extract(payload, '$.results') AS JSON[])) AS el
          FROM (SELECT DISTINCT processed_at, payload FROM official_payloads)
          WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.results') = 'ARRAY')), k AS (SELECT * FROM r WHERE idVariable IN (4, 5))
SELECT CASE idVariable WHEN 4 THEN 'Official Retailer Dollar' ELSE 'Official Wholesale Dollar' END AS exchange_rate_name,
       descripcion AS indicator_description, 'BCRA' AS source_reference, valor AS total_bid_price,
       avg(valor) OVER (PARTITION BY processed_at) AS avg_total_bid_price,
       CAST(try_strptime(fecha, '%Y-%m-%d') AS TIMESTAMP) AS updated_at, processed_at
FROM k
),
st AS (WITH o AS (SELECT processed_at, key AS index,
           CAST(json_extract(payload, '$.' || key) ->> 'price' AS DOUBLE) AS price,
           CAST(json_extract(payload, '$.' || key) ->> 'bid' AS DOUBLE) AS bid,
           CAST(json_extract(payload, '$.' || key) ->> 'ask' AS DOUBLE) AS ask,
           CAST(json_extract(payload, '$.' || key) ->> 'timestamp' AS DOUBLE) AS timestamp
    FROM (SELECT processed_at, payload, unnest(['ahorro', 'tarjeta', 'blue']) AS key
          FROM (SELECT DISTINCT processed_at, payload FROM dollar_payloads)
          WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')
    WHERE json_type(payload, '$.' || key) = 'OBJECT')
SELECT CASE index WHEN 'ahorro' THEN 'Saving Dollar' WHEN 'tarjeta' THEN 'Tourist Dollar'
                  WHEN 'blue' THEN 'Black Market Dollar' ELSE index END AS exchange_rate_name,
       CASE index WHEN 'ahorro' THEN 'Official retail dollar plus taxes for savers'
                  WHEN 'tarjeta' THEN 'Official retail dollar plus taxes for card spending abroad'
                  WHEN 'blue' THEN 'Informal street dollar' ELSE index END AS indicator_description,
       'Criptoya - USD' AS source_reference,
       coalesce(bid, price, 0.0) AS total_bid_price, coalesce(ask, price, 0.0) AS total_ask_price,
       avg(bid) OVER (PARTITION BY processed_at) AS avg_total_bid_price,
       avg(ask) OVER (PARTITION BY processed_at) AS avg_total_ask_price,
       make_timestamp(CAST(round(timestamp) AS BIGINT) * 1000000) - INTERVAL 3 HOUR AS updated_at, processed_at
FROM o
),
sc AS (WITH c AS (SELECT e.processed_at, e.key AS index,
           CAST(e.value ->> 'bid' AS DOUBLE) AS bid, CAST(e.value ->> 'totalBid' AS DOUBLE) AS totalBid,
           CAST(e.value ->> 'ask' AS DOUBLE) AS ask, CAST(e.value ->> 'totalAsk' AS DOUBLE) AS totalAsk,
           CAST(e.value ->> 'time' AS DOUBLE) AS time
    FROM (SELECT __id, processed_at, j.key, j.value
          FROM (SELECT row_number() OVER () AS __id, * FROM (SELECT DISTINCT processed_at, payload FROM crypto_payloads) WHERE json_valid(payload) AND json_type(payload) = 'OBJECT') v,
               json_each(v.payload) AS j) e
    WHERE e.__id IN (SELECT __id FROM (SELECT row_number() OVER () AS __id, * FROM (SELECT DISTINCT processed_at, payload FROM crypto_payloads)
                                       WHERE json_valid(payload) AND json_type(payload) = 'OBJECT') v2
                     WHERE coalesce((SELECT bool_and(json_type(j2.value) = 'OBJECT') FROM json_each(v2.payload) AS j2), true)))
SELECT CASE WHEN m.exchange_name_original IS NULL THEN c.index
            WHEN m.exchange_name_new IN ('null', 'none') THEN NULL ELSE m.exchange_name_new END AS exchange_rate_name,
       'USDT/ARS quote at a crypto exchange' AS indicator_description, 'Criptoya - Cripto' AS source_reference,
       c.bid AS bid_price, c.totalBid AS total_bid_price, c.ask AS ask_price, c.totalAsk AS total_ask_price,
       avg(c.totalBid) OVER (PARTITION BY c.processed_at) AS avg_total_bid_price,
       avg(c.totalAsk) OVER (PARTITION BY c.processed_at) AS avg_total_ask_price,
       make_timestamp(CAST(round(c.time) AS BIGINT) * 1000000) - INTERVAL 3 HOUR AS updated_at, c.processed_at
FROM c LEFT JOIN exchange_names m ON lower(c.index) = m.exchange_name_original
),
sm AS (WITH m AS (SELECT processed_at, 'MEP ' || bond || ' ' || label AS index,
           CAST(e ->> 'price' AS DOUBLE) AS price, CAST(e ->> 'variation' AS DOUBLE) AS variation,
           CAST(e ->> 'timestamp' AS DOUBLE) AS timestamp
    FROM (SELECT processed_at, bond, label, json_extract(payload, '$.mep.' || bond || '.' || term) AS e
          FROM (SELECT DISTINCT processed_at, payload FROM dollar_payloads
                WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
               (SELECT unnest(['ax29', 'gz31', 'letq']) AS bond),
               (SELECT * FROM (VALUES ('ci', 'CI'), ('24hs', '24 hs')) AS x(term, label)))
    WHERE json_type(e) = 'OBJECT')
SELECT index AS exchange_rate_name,
       'Dollar implied by buying a bond in pesos and selling it in dollars' AS indicator_description,
       'Criptoya - MEP' AS source_reference, coalesce(price, 0.0) AS total_bid_price,
       avg(price) OVER (PARTITION BY processed_at) AS avg_total_bid_price,
       make_timestamp(CAST(round(timestamp) AS BIGINT) * 1000000) - INTERVAL 3 HOUR AS updated_at, processed_at
FROM m
),
sl AS (WITH w AS (SELECT processed_at, epoch_ns(bar_ts) AS DATETIME,
           TRBO_BA * 10 / nullif(TRBO, 0) AS TRBO, PTRX_BA * 1 / nullif(PTRX, 0) AS PTRX,
           ENRG_BA * 25 / nullif(ENRG, 0) AS ENRG
    FROM (SELECT processed_at, bar_ts, TRBO_BA, TRBO, PTRX_BA, PTRX, ENRG_BA, ENRG
    FROM (SELECT processed_at, bar_ts,
                 max(CASE WHEN ticker = 'TRBO.BA' THEN c END) AS TRBO_BA, max(CASE WHEN ticker = 'TRBO' THEN c END) AS TRBO,
                 max(CASE WHEN ticker = 'PTRX.BA' THEN c END) AS PTRX_BA, max(CASE WHEN ticker = 'PTRX' THEN c END) AS PTRX,
                 max(CASE WHEN ticker = 'ENRG.BA' THEN c END) AS ENRG_BA, max(CASE WHEN ticker = 'ENRG' THEN c END) AS ENRG,
                 bool_or(ticker = 'TRBO.BA') AS has_anchor,
                 row_number() OVER (PARTITION BY processed_at ORDER BY bool_or(ticker = 'TRBO.BA') DESC, bar_ts DESC) AS rn
          FROM (SELECT processed_at, ticker, bar_ts, CASE WHEN lower(CAST(adj_close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE adj_close END AS c
                FROM price_bars)
          GROUP BY processed_at, bar_ts)
    WHERE has_anchor AND rn = 1)), l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (v FOR ticker IN (TRBO, PTRX, ENRG)))
SELECT 'CCL ' || ticker AS exchange_rate_name,
       'Dollar implied by a share listed both locally and abroad' AS indicator_description,
       'Yahoo Finance' AS source_reference, v AS total_bid_price,
       avg(v) OVER (PARTITION BY processed_at) AS avg_total_bid_price,
       make_timestamp(CAST(floor(DATETIME / 1000000000) AS BIGINT) * 1000000) - INTERVAL 3 HOUR AS updated_at,
       processed_at
FROM l
)
SELECT exchange_rate_name, indicator_description, source_reference, NULL::DOUBLE AS bid_price, total_bid_price,
       NULL::DOUBLE AS ask_price, NULL::DOUBLE AS total_ask_price, avg_total_bid_price,
       NULL::DOUBLE AS avg_total_ask_price, updated_at, processed_at FROM so
UNION ALL SELECT exchange_rate_name, indicator_description, source_reference, NULL, total_bid_price, NULL,
       total_ask_price, avg_total_bid_price, avg_total_ask_price, updated_at, processed_at FROM st
UNION ALL SELECT exchange_rate_name, indicator_description, source_reference, bid_price, total_bid_price, ask_price,
       total_ask_price, avg_total_bid_price, avg_total_ask_price, updated_at, processed_at FROM sc
UNION ALL SELECT exchange_rate_name, indicator_description, source_reference, NULL, total_bid_price, NULL, NULL,
       avg_total_bid_price, NULL, updated_at, processed_at FROM sm
UNION ALL SELECT exchange_rate_name, indicator_description, source_reference, NULL, total_bid_price, NULL, NULL,
       avg_total_bid_price, NULL, updated_at, processed_at FROM sl

)
SELECT DISTINCT processed_at FROM q
WHERE processed_at > coalesce((SELECT max(processed_at) FROM rate_history), TIMESTAMP '0001-01-01')
