-- Success, accepted reading count and newest accepted instant of every request.
WITH e AS (
    SELECT payload_id, sensor_id, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS ok
    FROM reading_payloads WHERE body IS NOT NULL
), x AS (
    SELECT payload_id, sensor_id, CAST(i + 1 AS INTEGER) AS position,
           json_extract_string(body, '$[' || i || '].createdAt') AS created_at_text,
           json_extract_string(body, '$[' || i || '].value') AS value_text, false AS parse_error
    FROM e, range(CAST(json_array_length(body) AS BIGINT)) r(i) WHERE ok
    UNION ALL
    SELECT payload_id, sensor_id, NULL, NULL, NULL, true FROM e WHERE NOT ok
), p AS (
    SELECT x.*, regexp_extract(created_at_text, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$',
                               ['d', 'hm', 's', 'f', 'z']) AS m,
           regexp_full_match(created_at_text, '(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AS tok,
           trim(value_text, ' \t\n\r') AS vt
    FROM x WHERE NOT parse_error
), q AS (
    SELECT p.*,
           CASE WHEN tok THEN try_strptime(
               m.d || ' ' || m.hm || coalesce(nullif(m.s, ''), ':00') || '.' ||
               rpad(substr(coalesce(nullif(m.f, ''), '.0'), 2, 6), 6, '0') ||
               CASE WHEN m.z = '' OR m.z = 'Z' THEN '+00:00' ELSE m.z END,
               '%Y-%m-%d %H:%M:%S.%f%z') END AS tz_ts,
           CASE WHEN regexp_full_match(vt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(vt AS DOUBLE) END AS v
    FROM p
), c AS (
    SELECT payload_id, position, sensor_id, created_at_text, tz_ts AT TIME ZONE 'UTC' AS measurement_timestamp,
           CASE WHEN isfinite(v) THEN v END AS value
    FROM q
), a AS (
    SELECT payload_id, count(*) AS n, max(measurement_timestamp) AS last_ts
    FROM c WHERE measurement_timestamp IS NOT NULL AND value IS NOT NULL GROUP BY 1
), s AS (
    SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END, false) AS success
    FROM reading_payloads
)
SELECT s.payload_id, s.sensor_id, s.chunk_from AT TIME ZONE 'UTC' AS chunk_from,
       s.chunk_to AT TIME ZONE 'UTC' AS chunk_to, s.success,
       CASE WHEN s.success THEN coalesce(a.n, 0) ELSE 0 END AS points_fetched,
       CASE WHEN s.success THEN a.last_ts END AS last_timestamp_in_chunk
FROM s LEFT JOIN a USING (payload_id)
