-- One raw row per kept bond and settlement term of each distinct valid dollar body.
WITH l AS (SELECT DISTINCT processed_at, payload FROM dollar_payloads),
v AS (SELECT * FROM l WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
k AS (
    SELECT processed_at, payload, b.bond, t.term, t.label
    FROM v, (SELECT unnest(['ax29', 'gz31', 'letq']) AS bond) b,
         (SELECT * FROM (VALUES ('ci', 'CI'), ('24hs', '24 hs')) AS x(term, label)) t
), q AS (SELECT processed_at, bond, label, json_extract(payload, '$.mep.' || bond || '.' || term) AS e FROM k)
SELECT processed_at, 'MEP ' || bond || ' ' || label AS index,
       CAST(e ->> 'price' AS DOUBLE) AS price, CAST(e ->> 'variation' AS DOUBLE) AS variation,
       CAST(e ->> 'timestamp' AS DOUBLE) AS timestamp
FROM q WHERE json_type(e) = 'OBJECT'
