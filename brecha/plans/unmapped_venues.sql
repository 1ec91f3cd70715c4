-- Raw crypto keys the lookup does not map, with batches seen and first / last batch.
WITH c AS (SELECT e.processed_at, e.key AS index,
           CAST(e.value ->> 'bid' AS DOUBLE) AS bid, CAST(e.value ->> 'totalBid' AS DOUBLE) AS totalBid,
           CAST(e.value ->> 'ask' AS DOUBLE) AS ask, CAST(e.value ->> 'totalAsk' AS DOUBLE) AS totalAsk,
           CAST(e.value ->> 'time' AS DOUBLE) AS time
    FROM (SELECT __id, processed_at, j.key, j.value
          FROM (SELECT row_number() OVER () AS __id, * FROM (SELECT DISTINCT processed_at, payload FROM crypto_payloads) WHERE json_valid(payload) AND json_type(payload) = 'OBJECT') v,
               json_each(v.payload) AS j) e
    WHERE e.__id IN (SELECT __id FROM (SELECT row_number() OVER () AS __id, * FROM (SELECT DISTINCT processed_at, payload FROM crypto_payloads)
                                       WHERE json_valid(payload) AND json_type(payload) = 'OBJECT') v2
                     WHERE coalesce((SELECT bool_and(json_type(j2.value) = 'OBJECT') FROM json_each(v2.payload) AS j2), true)))
SELECT index AS raw_key, count(DISTINCT processed_at) AS batches, min(processed_at) AS first_seen,
       max(processed_at) AS last_seen
FROM c WHERE lower(index) NOT IN (SELECT exchange_name_original FROM exchange_names) GROUP BY index
