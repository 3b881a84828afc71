-- The lowest sound reading of every sensor and instant, with its smallest id.
SELECT id, sensor_id, value, measurement_timestamp
FROM measurements
WHERE isfinite(value) AND sensor_id IN (SELECT sensor_id FROM sensors)
QUALIFY row_number() OVER (PARTITION BY sensor_id, measurement_timestamp ORDER BY value, id) = 1
