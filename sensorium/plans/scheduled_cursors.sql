-- What a load of all landed responses brings to each station.
WITH docs AS (
    SELECT body ->> '$._id' AS box_id, try_cast(body ->> '$.lastMeasurementAt' AS TIMESTAMPTZ) AS newest
    FROM station_payloads
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND length(body ->> '$._id') > 0
), boxes AS (
    SELECT box_id, false AS is_new, last_data_fetched AS cursor FROM stations
    UNION ALL
    SELECT box_id, true, coalesce(max(newest), TIMESTAMPTZ '2025-01-01 00:00:00+00') - INTERVAL 365 DAY
    FROM docs WHERE box_id NOT IN (SELECT box_id FROM stations) GROUP BY box_id
), s AS (
    SELECT box_id, chunk_from, chunk_to, sensor_id,
           bool_or(coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END, false)) AS ok
    FROM reading_payloads GROUP BY ALL
), sl AS (
    SELECT box_id, chunk_from, chunk_to, bool_and(ok) AS ok FROM s GROUP BY ALL
), c AS (
    SELECT box_id, count(*) FILTER (WHERE NOT ok) AS failed,
           CASE WHEN bool_and(ok) THEN max(chunk_to) ELSE min(chunk_from) FILTER (WHERE NOT ok) END AS target
    FROM sl GROUP BY 1
)
SELECT b.box_id, b.is_new, coalesce(c.failed, 0) AS failed_slices, greatest(b.cursor, c.target) AS last_data_fetched
FROM boxes b LEFT JOIN c USING (box_id)
