-- Differences v[t-1] - v[t-1-k] for k in 1, 3, 6, 12, 24.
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
SELECT sensor_id, time_bucket, value,
       lag(value, 1) OVER w - lag(value, 2) OVER w AS value_diff_1,
       lag(value, 1) OVER w - lag(value, 4) OVER w AS value_diff_3,
       lag(value, 1) OVER w - lag(value, 7) OVER w AS value_diff_6,
       lag(value, 1) OVER w - lag(value, 13) OVER w AS value_diff_12,
       lag(value, 1) OVER w - lag(value, 25) OVER w AS value_diff_24
FROM s WINDOW w AS (PARTITION BY sensor_id ORDER BY time_bucket)
