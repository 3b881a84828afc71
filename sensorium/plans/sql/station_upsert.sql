-- Stored stations merged with valid polled documents; new stations get an initial cursor.
WITH d AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, box_id AS requested_box_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
           http_status, body,
           coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
                    AND length(json_extract_string(body, '$._id')) > 0, false) AS valid
    FROM station_payloads
), v AS (
    SELECT fetch_id, fetched_at, json_extract_string(body, '$._id') AS box_id,
           json_extract_string(body, '$.name') AS name, json_extract_string(body, '$.exposure') AS exposure,
           json_extract_string(body, '$.model') AS model, CAST(json_extract(body, '$.currentLocation') AS VARCHAR) AS location,
           (CASE WHEN regexp_full_match(json_extract_string(body, '$.createdAt'), '(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_strptime(regexp_extract(json_extract_string(body, '$.createdAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).d || ' ' || regexp_extract(json_extract_string(body, '$.createdAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).hm || coalesce(nullif(regexp_extract(json_extract_string(body, '$.createdAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).s, ''), ':00') || '.' || rpad(substr(coalesce(nullif(regexp_extract(json_extract_string(body, '$.createdAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).f, ''), '.0'), 2, 6), 6, '0') || CASE WHEN regexp_extract(json_extract_string(body, '$.createdAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).z = '' OR regexp_extract(json_extract_string(body, '$.createdAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).z = 'Z' THEN '+00:00' ELSE regexp_extract(json_extract_string(body, '$.createdAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).z END, '%Y-%m-%d %H:%M:%S.%f%z') END) AT TIME ZONE 'UTC' AS created_at, (CASE WHEN regexp_full_match(json_extract_string(body, '$.updatedAt'), '(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_strptime(regexp_extract(json_extract_string(body, '$.updatedAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).d || ' ' || regexp_extract(json_extract_string(body, '$.updatedAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).hm || coalesce(nullif(regexp_extract(json_extract_string(body, '$.updatedAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).s, ''), ':00') || '.' || rpad(substr(coalesce(nullif(regexp_extract(json_extract_string(body, '$.updatedAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).f, ''), '.0'), 2, 6), 6, '0') || CASE WHEN regexp_extract(json_extract_string(body, '$.updatedAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).z = '' OR regexp_extract(json_extract_string(body, '$.updatedAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).z = 'Z' THEN '+00:00' ELSE regexp_extract(json_extract_string(body, '$.updatedAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).z END, '%Y-%m-%d %H:%M:%S.%f%z') END) AT TIME ZONE 'UTC' AS updated_at, (CASE WHEN regexp_full_match(json_extract_string(body, '$.lastMeasurementAt'), '(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_strptime(regexp_extract(json_extract_string(body, '$.lastMeasurementAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).d || ' ' || regexp_extract(json_extract_string(body, '$.lastMeasurementAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).hm || coalesce(nullif(regexp_extract(json_extract_string(body, '$.lastMeasurementAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).s, ''), ':00') || '.' || rpad(substr(coalesce(nullif(regexp_extract(json_extract_string(body, '$.lastMeasurementAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).f, ''), '.0'), 2, 6), 6, '0') || CASE WHEN regexp_extract(json_extract_string(body, '$.lastMeasurementAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).z = '' OR regexp_extract(json_extract_string(body, '$.lastMeasurementAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).z = 'Z' THEN '+00:00' ELSE regexp_extract(json_extract_string(body, '$.lastMeasurementAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).z END, '%Y-%m-%d %H:%M:%S.%f%z') END) AT TIME ZONE 'UTC' AS last_measurement_at,
           CAST(coalesce(json_array_length(body, '$.sensors'), 0) AS INTEGER) AS sensor_count, body
    FROM d WHERE valid
), lm AS (
    SELECT box_id, max(last_measurement_at) AS doc_lm FROM v GROUP BY 1
), lt AS (
    SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY box_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), u AS (
    SELECT st.box_id, st.name, st.exposure, st.model, st.current_location,
           greatest(st.last_measurement_at AT TIME ZONE 'UTC', lm.doc_lm) AS last_measurement_at,
           st.last_data_fetched AT TIME ZONE 'UTC' AS last_data_fetched,
           st.created_at AT TIME ZONE 'UTC' AS created_at, st.updated_at AT TIME ZONE 'UTC' AS updated_at,
           false AS is_new
    FROM stations st LEFT JOIN lm USING (box_id)
    UNION ALL
    SELECT lt.box_id, lt.name, lt.exposure, lt.model, lt.location, lm.doc_lm,
           coalesce(lm.doc_lm, TIMESTAMP '2025-01-01') - INTERVAL 365 DAY,
           coalesce(lt.created_at, TIMESTAMP '2025-01-01'), coalesce(lt.updated_at, TIMESTAMP '2025-01-01'), true
    FROM lt JOIN lm USING (box_id)
    WHERE lt.box_id NOT IN (SELECT box_id FROM stations)
)
SELECT box_id, name, last_measurement_at, last_data_fetched, created_at, updated_at, is_new FROM u
