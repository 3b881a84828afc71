-- Rows with 25 earlier and 48 later rows, with their position.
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
), p AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY time_bucket) AS position,
           count(*) OVER (PARTITION BY sensor_id) AS n
    FROM s
), c AS (
    SELECT * FROM p WHERE position > 25 AND position <= n - 48
), h AS (
    SELECT *, CASE WHEN time_bucket >= max(time_bucket) OVER (PARTITION BY sensor_id) - INTERVAL 48 HOUR
                   THEN 'validation' ELSE 'train' END AS role
    FROM c
)
SELECT sensor_id, time_bucket, position FROM c
