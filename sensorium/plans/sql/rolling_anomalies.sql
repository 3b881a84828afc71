-- Hourly means beyond two rolling deviations of the centred 20-row rolling mean.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
), s AS (
    SELECT sensor_id, date_trunc('hour', ts) AS time_bucket, avg(value) AS value
    FROM r
    WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2025-01-01'
    GROUP BY 1, 2
), w AS (
    SELECT *, avg(value) OVER f AS rolling_mean, stddev_samp(value) OVER f AS rolling_std
    FROM s
    WINDOW f AS (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 10 PRECEDING AND 9 FOLLOWING)
)
SELECT sensor_id, time_bucket, value, rolling_mean, rolling_std
FROM w WHERE abs(value - rolling_mean) > 2 * rolling_std
