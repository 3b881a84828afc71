-- Months with the highest and the lowest median of hourly means per sensor.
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
), m AS (
    SELECT sensor_id, CAST(month(time_bucket) AS INTEGER) AS grp, median(value) AS median
    FROM s GROUP BY 1, 2
)
SELECT sensor_id,
       arg_min(grp, (-median, grp)) AS high_grp, max(median) AS high_median,
       arg_min(grp, (median, grp)) AS low_grp, min(median) AS low_median
FROM m GROUP BY 1
