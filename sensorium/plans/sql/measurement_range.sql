-- Stored readings of June 2024, both bounds included, as stored.
SELECT id, sensor_id, value, measurement_timestamp AT TIME ZONE 'UTC' AS measurement_timestamp
FROM measurements
WHERE measurement_timestamp AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2024-06-01' AND TIMESTAMP '2024-07-01'
