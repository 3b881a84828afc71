-- Stations without a reading in the 31 days before 2025.
WITH n AS (
    SELECT sensor_id, max(measurement_timestamp) AS newest
    FROM measurements WHERE isfinite(value) GROUP BY 1
), o AS (
    SELECT box_id, max(newest) AS newest, list_sort(list(DISTINCT sensor_id)) AS ids
    FROM sensors LEFT JOIN n USING (sensor_id) GROUP BY 1
)
SELECT box_id, name, greatest(last_measurement_at, newest) AS last_reading_at, last_data_fetched,
       coalesce(ids, []) AS sensor_ids
FROM stations LEFT JOIN o USING (box_id)
WHERE greatest(last_measurement_at, newest) < TIMESTAMPTZ '2024-12-01 00:00:00+00'
