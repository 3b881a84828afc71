-- Hourly means in [origin - 21 days, origin] for each sensor's latest forecast origin.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
), o AS (
    SELECT sensor_id, max(issued_at) AT TIME ZONE 'UTC' AS origin FROM forecast_log GROUP BY 1
), s AS (
    SELECT sensor_id, date_trunc('hour', ts) AS time_bucket, avg(value) AS value FROM r GROUP BY 1, 2
)
SELECT s.sensor_id, s.time_bucket, s.value, o.origin
FROM s JOIN o USING (sensor_id)
WHERE s.time_bucket BETWEEN o.origin - INTERVAL 21 DAY AND o.origin
