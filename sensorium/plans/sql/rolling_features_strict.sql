-- Means and sample deviations over exactly n previous rows, NULL until the frame is full.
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
SELECT sensor_id, time_bucket, value , CASE WHEN count(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3 THEN avg(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS roll_mean_3, CASE WHEN count(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3 THEN stddev_samp(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS roll_std_3, CASE WHEN count(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) = 6 THEN avg(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) END AS roll_mean_6, CASE WHEN count(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) = 6 THEN stddev_samp(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) END AS roll_std_6, CASE WHEN count(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) = 24 THEN avg(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) END AS roll_mean_24, CASE WHEN count(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) = 24 THEN stddev_samp(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) END AS roll_std_24, CASE WHEN count(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING) = 48 THEN avg(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING) END AS roll_mean_48, CASE WHEN count(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING) = 48 THEN stddev_samp(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING) END AS roll_std_48, CASE WHEN count(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING) = 72 THEN avg(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING) END AS roll_mean_72, CASE WHEN count(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING) = 72 THEN stddev_samp(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING) END AS roll_std_72, CASE WHEN count(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) = 168 THEN avg(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) END AS roll_mean_168, CASE WHEN count(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) = 168 THEN stddev_samp(value) OVER (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) END AS roll_std_168
FROM s
