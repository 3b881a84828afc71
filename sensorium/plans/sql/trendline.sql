-- Least squares of hourly means on epoch seconds per sensor over 2024.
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
)
SELECT sensor_id, count(*) AS n,
       CASE WHEN count(*) >= 2 THEN regr_slope(value, epoch(time_bucket)) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(value, epoch(time_bucket)) END AS intercept
FROM s GROUP BY 1
