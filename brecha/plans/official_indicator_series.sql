-- One daily value per official indicator and date; the latest publication wins.
WITH r AS (SELECT processed_at, CAST(el ->> 'idVariable' AS BIGINT) AS idVariable, CAST(el ->> 'cdSerie' AS BIGINT) AS cdSerie,
           el ->> 'descripcion' AS descripcion, el ->> 'fecha' AS fecha, CAST(el ->> 'valor' AS DOUBLE) AS valor
    FROM (SELECT processed_at, unnest(CAST(json_extract(payload, '$.results') AS JSON[])) AS el
          FROM (SELECT DISTINCT processed_at, payload FROM official_payloads)
          WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.results') = 'ARRAY')),
d AS (SELECT *, CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE) AS day FROM r),
k AS (SELECT * FROM d WHERE valor IS NOT NULL AND day IS NOT NULL)
SELECT idVariable, day AS fecha, arg_max(valor, (processed_at, valor)) AS valor,
       arg_max(descripcion, (processed_at, valor)) AS descripcion, min(processed_at) AS first_seen
FROM k GROUP BY idVariable, day
