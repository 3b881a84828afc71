-- Values 1, 2, 3 and 24 rows earlier on the sixteen-week hourly series.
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
       lag(value, 1) OVER w AS value_lag_1, lag(value, 2) OVER w AS value_lag_2,
       lag(value, 3) OVER w AS value_lag_3, lag(value, 24) OVER w AS value_lag_24
FROM s WINDOW w AS (PARTITION BY sensor_id ORDER BY time_bucket)
