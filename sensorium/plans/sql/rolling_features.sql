-- Means and sample deviations over up to n previous rows (partial frames allowed).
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
SELECT sensor_id, time_bucket, value , avg(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS roll_mean_3, stddev_samp(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS roll_std_3, avg(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS roll_mean_6, stddev_samp(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS roll_std_6, avg(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS roll_mean_24, stddev_samp(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS roll_std_24, avg(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING) AS roll_mean_48, stddev_samp(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING) AS roll_std_48, avg(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING) AS roll_mean_72, stddev_samp(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING) AS roll_std_72, avg(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS roll_mean_168, stddev_samp(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS roll_std_168
FROM s
