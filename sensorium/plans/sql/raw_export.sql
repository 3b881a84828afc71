-- Newest million distinct stored readings of each known sensor.
WITH d AS (
    SELECT DISTINCT id, sensor_id, value, measurement_timestamp AT TIME ZONE 'UTC' AS measurement_timestamp
    FROM measurements WHERE sensor_id IN (SELECT sensor_id FROM sensors)
)
SELECT id, sensor_id, value, measurement_timestamp FROM d
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY measurement_timestamp DESC, id DESC, value DESC) <= 1000000
