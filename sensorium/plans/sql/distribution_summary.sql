-- Mean, median, sample deviation and bias-adjusted skewness of hourly means per sensor.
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
SELECT sensor_id, count(*) AS n, avg(value) AS mean, median(value) AS median,
       stddev_samp(value) AS stddev,
       CASE WHEN count(*) < 3 THEN NULL WHEN stddev_pop(value) = 0 THEN 0.0
            ELSE skewness(value) END AS skewness
FROM s GROUP BY 1
