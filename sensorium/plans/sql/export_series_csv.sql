-- Hourly means of the last week smoothed over three non-empty hours.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements WHERE isfinite(value) GROUP BY 1, 2
), h AS (
    SELECT sensor_id, date_trunc('hour', ts) AS time_bucket, avg(value) AS mean FROM r
    WHERE ts >= TIMESTAMP '2024-12-25' AND ts < TIMESTAMP '2025-01-01' GROUP BY 1, 2
)
SELECT sensor_id, time_bucket,
       avg(mean) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS smoothed_value
FROM h
