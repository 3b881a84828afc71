-- Hourly means in the 30 days before each distinct model training time.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
), w AS (
    SELECT DISTINCT sensor_id, last_trained_at AT TIME ZONE 'UTC' AS window_end
    FROM model_registry WHERE last_trained_at IS NOT NULL
), wh AS (
    SELECT w.sensor_id, w.window_end, date_trunc('hour', r.ts) AS time_bucket, avg(r.value) AS value,
           count(*) AS count
    FROM w JOIN r ON r.sensor_id = w.sensor_id AND r.ts >= w.window_end - INTERVAL 30 DAY AND r.ts < w.window_end
    GROUP BY 1, 2, 3
), nv AS (
    SELECT sensor_id, window_end,
           sqrt(avg((value - naive) ^ 2)) AS naive_val_rmse, avg(abs(value - naive)) AS naive_val_mae
    FROM (SELECT *, lag(value, 24) OVER (PARTITION BY sensor_id, window_end ORDER BY time_bucket) AS naive FROM wh)
    WHERE naive IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM wh
