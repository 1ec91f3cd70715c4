-- One row per element of `results` of each distinct valid official body.
WITH l AS (SELECT DISTINCT processed_at, payload FROM official_payloads),
v AS (
    SELECT * FROM l
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.results') = 'ARRAY'
),
e AS (SELECT processed_at, unnest(CAST(json_extract(payload, '$.results') AS JSON[])) AS el FROM v)
SELECT processed_at,
       CAST(el ->> 'idVariable' AS BIGINT) AS idVariable, CAST(el ->> 'cdSerie' AS BIGINT) AS cdSerie,
       el ->> 'descripcion' AS descripcion, el ->> 'fecha' AS fecha, CAST(el ->> 'valor' AS DOUBLE) AS valor
FROM e
