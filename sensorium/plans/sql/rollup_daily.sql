-- Daily rollup of all valid readings: mean of the readings and their number.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
)
SELECT date_trunc('day', ts) AS bucket, sensor_id, avg(value) AS average_value, count(*) AS reading_count
FROM r
GROUP BY 1, 2
