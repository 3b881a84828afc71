-- One raw record per element of every landed reading body.
WITH e AS (
    SELECT payload_id, sensor_id,
           -- Numbers are quoted first, as the JSON functions would render them anew.
           regexp_replace(body, '("value"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(\s*[,}])',
                          '\1"\2"\3', 'g') AS body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS ok
    FROM reading_payloads WHERE body IS NOT NULL
), x AS (
    SELECT payload_id, sensor_id, CAST(i + 1 AS INTEGER) AS position,
           json_extract_string(body, '$[' || i || '].createdAt') AS created_at_text,
           json_extract_string(body, '$[' || i || '].value') AS value_text, false AS parse_error
    FROM e, range(CAST(json_array_length(body) AS BIGINT)) r(i) WHERE ok
    UNION ALL
    SELECT payload_id, sensor_id, NULL, NULL, NULL, true FROM e WHERE NOT ok
)
SELECT * FROM x
