-- Landed rows whose body is not the JSON shape its loader expects; repeats kept.
SELECT 'official' AS source, processed_at, payload FROM official_payloads
WHERE NOT CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
               THEN coalesce(json_type(payload, '$.results') = 'ARRAY', false) ELSE false END
UNION ALL
SELECT 'dollar', processed_at, payload FROM dollar_payloads
WHERE NOT CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
               THEN len(list_intersect(json_keys(payload), ['ahorro', 'tarjeta', 'blue', 'mep'])) > 0
               ELSE false END
UNION ALL
SELECT 'crypto', processed_at, payload FROM crypto_payloads c
WHERE NOT CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
               THEN coalesce((SELECT bool_and(json_type(j.value) = 'OBJECT') FROM json_each(c.payload) AS j), true)
               ELSE false END
