-- Hourly-mean statistics of [2024-12-25, 2025-01-01) against the week ending one second before it.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
), b AS (
    SELECT sensor_id,
           CASE WHEN ts >= TIMESTAMP '2024-12-25' AND ts < TIMESTAMP '2025-01-01' THEN 'cur'
                WHEN ts >= TIMESTAMP '2024-12-17 23:59:59' AND ts < TIMESTAMP '2024-12-24 23:59:59' THEN 'prev'
           END AS period,
           date_trunc('hour', ts) AS time_bucket, avg(value) AS v
    FROM r
    GROUP BY 1, 2, 3
), g AS (
    SELECT sensor_id,
           max(v) FILTER (WHERE period = 'cur') AS cur_max, min(v) FILTER (WHERE period = 'cur') AS cur_min,
           avg(v) FILTER (WHERE period = 'cur') AS cur_mean,
           max(v) FILTER (WHERE period = 'prev') AS prev_max, min(v) FILTER (WHERE period = 'prev') AS prev_min,
           avg(v) FILTER (WHERE period = 'prev') AS prev_mean
    FROM b WHERE period IS NOT NULL
    GROUP BY 1
)
SELECT *,
       CASE WHEN cur_max IS NULL OR prev_max IS NULL THEN NULL WHEN cur_max > prev_max THEN 'up'
            WHEN cur_max < prev_max THEN 'down' ELSE 'level' END AS max_trend,
       CASE WHEN cur_min IS NULL OR prev_min IS NULL THEN NULL WHEN cur_min > prev_min THEN 'up'
            WHEN cur_min < prev_min THEN 'down' ELSE 'level' END AS min_trend,
       CASE WHEN cur_mean IS NULL OR prev_mean IS NULL THEN NULL WHEN cur_mean > prev_mean THEN 'up'
            WHEN cur_mean < prev_mean THEN 'down' ELSE 'level' END AS mean_trend
FROM g
