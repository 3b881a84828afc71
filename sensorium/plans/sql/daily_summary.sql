-- Per UTC day and sensor: min, max, mean and count of valid readings.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
)
SELECT date_trunc('day', ts) AS day, sensor_id, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS average_value, count(*) AS count
FROM r
GROUP BY 1, 2
