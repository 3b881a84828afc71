-- Sine and cosine of the UTC hour.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
), s AS (
    SELECT sensor_id, date_trunc('hour', ts) AS time_bucket, avg(value) AS value
    FROM r
    WHERE ts >= TIMESTAMP '2025-01-01' - INTERVAL 112 DAY AND ts < TIMESTAMP '2025-01-01'
    GROUP BY 1, 2
)
SELECT sensor_id, time_bucket, value, sin(2 * pi() * hour(time_bucket) / 24) AS hour_sin,
       cos(2 * pi() * hour(time_bucket) / 24) AS hour_cos
FROM s
